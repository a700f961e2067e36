"""Build and publish the seven standard reports from the enriched table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from curbline.reports import popularity, tips
from curbline.session import run_concurrently
from curbline.sources.tables import cached, write_table

_POPULARITY_KEYS = {
    "popular_pickup": ("pulocation",),
    "popular_dropoff": ("dolocation",),
    "popular_route": popularity.ROUTE,
}
_TIP_DIMENSIONS = {
    f"tip_by_{dimension.name}": dimension for dimension in tips.DIMENSIONS
}

REPORT_KEYS = _POPULARITY_KEYS | {
    name: (d.column,) for name, d in _TIP_DIMENSIONS.items()
}


def publish_reports(enriched_df: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write each report in rank order to ``output_dir/NAME`` and return the stored tables.

    The trips are scanned twice, once for routes and once for tips. All seven reports are derived
    from those two small aggregates.
    """
    with (
        cached(popularity.count_trips(enriched_df, popularity.ROUTE)) as route_counts,
        cached(tips.build_stacked_tip_profiles(enriched_df)) as tip_profiles,
    ):

        def publish(name: str) -> DataFrame:
            if name in _TIP_DIMENSIONS:
                report = tips.extract_dimension_profile(
                    tip_profiles, _TIP_DIMENSIONS[name]
                )
            else:
                counts = route_counts.groupBy(*REPORT_KEYS[name]).agg(
                    F.sum("trips").alias("trips")
                )
                report = popularity.rank_counts(counts, REPORT_KEYS[name])
            return write_table(report, f"{output_dir}/{name}")

        return dict(
            zip(
                REPORT_KEYS,
                run_concurrently(enriched_df.sparkSession, publish, REPORT_KEYS),
            )
        )


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the reports with their keys cast to strings. Popularity rows have null tip columns."""

    def add_key_columns(name: str) -> DataFrame:
        first_key, *other_keys = REPORT_KEYS[name]
        key_columns = {
            "report": lit(name),
            "group_key": col(first_key).cast("string"),
            "second_key": col(other_keys[0]) if other_keys else lit(""),
        }
        return reports[name].withColumns(key_columns)

    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(add_key_columns, reports),
    )
    measures = ("trips", "tipped", "tipped_fraction", "median_tip", "avg_tip")
    return combined_df.select("report", "group_key", "second_key", *measures)
