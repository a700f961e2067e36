"""Tests for the corpus jobs. All texts, pages and archives in these tests are synthetic."""
