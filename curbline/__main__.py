"""Entry point for ``python -m curbline``; can also be passed to ``spark-submit``."""

from curbline.cli import main

main()
