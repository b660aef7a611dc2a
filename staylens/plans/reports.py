"""The text lines the suite writes for its questions, one folder per platform and query."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.aggregates import share_percent
from staylens.plans import rentals as R
from staylens.session import fresh_location, read_table
from staylens.sources.sinks import write_report_lines

DEFAULT_PLATFORM = "spark"
# Line templates of the count and strict-share reports.
ZIP_RANGE_LINE = "There are {n} listings with over 2 bedrooms in zipcode range from 97201 - 972010."
CITY_LINE = "There are {n} listings with over 2 bedrooms in the city of Portland."
STRICT_LINE = "The percentage of listings with a strict cancellation policy is {p}%"


def significant(value: Column, digits: int = 7) -> Column:
    """``value`` to ``digits`` significant digits, without trailing zeros or point; 'NaN' when null."""
    text = F.format_string(f"%.{digits}g", value)
    plain = F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")
    scientific = F.regexp_replace(text, r"\.?0+e", "e")
    shown = F.when(text.contains("e"), scientific).when(text.contains("."), plain).otherwise(text)
    # format_string renders a null as the text 'null'; the report prints NaN for a missing share.
    return F.when(value.isNull() | F.isnan(value), F.lit("NaN")).otherwise(shown)


def _fill(template: str, key: str, value: Column) -> Column:
    before, after = template.split("{" + key + "}")
    return F.concat(F.lit(before), value, F.lit(after))


def summary_report_lines(listings: DataFrame) -> DataFrame:
    """The count and strict-share lines, from one pass over listings."""
    zip_value = R.zipcode_value(F.col("zipcode"))
    many_bedrooms = F.col("bedrooms") > 2
    base = (F.col("property_type") == "House") & F.col("calendar_updated").rlike("(?i)(today|yesterday|days)")
    strict = base & F.col("cancellation_policy").contains("strict")
    counts = listings.agg(
        F.count_if(many_bedrooms & zip_value.between(97201, 97210)).alias("zip_n"),
        F.count_if(many_bedrooms & (F.col("city") == "Portland")).alias("city_n"),
        F.count_if(strict).alias("strict_n"),
        F.count_if(base).alias("base_n"),
    )
    pct = share_percent(F.col("strict_n"), F.col("base_n"))
    lines = F.array(
        F.struct(F.lit("Query 1").alias("query"), F.lit(1).alias("line_no"), _fill(ZIP_RANGE_LINE, "n", F.col("zip_n").cast("string")).alias("line")),
        F.struct(F.lit("Query 1").alias("query"), F.lit(2).alias("line_no"), _fill(CITY_LINE, "n", F.col("city_n").cast("string")).alias("line")),
        F.struct(F.lit("Query 3").alias("query"), F.lit(1).alias("line_no"), _fill(STRICT_LINE, "p", significant(pct)).alias("line")),
    )
    return counts.select(F.inline(lines))


def summary_report_lines_job(spark: SparkSession, root: str, platform: str = DEFAULT_PLATFORM) -> DataFrame:
    lines = summary_report_lines(read_table(spark, root, "listings"))
    path = fresh_location(spark, "report_lines")
    write_report_lines(lines.withColumn("platform", F.lit(platform)), path)
    return lines


def frequent_traveller_report_job(spark: SparkSession, root: str, platform: str = DEFAULT_PLATFORM) -> DataFrame:
    traveller = R.frequent_traveller(read_table(spark, root, "listings"), read_table(spark, root, "reviews"))
    lines = R.frequent_traveller_report(traveller).checkpoint()
    path = fresh_location(spark, "report_lines")
    write_report_lines(lines.withColumn("platform", F.lit(platform)).withColumn("query", F.lit("Query 7")), path)
    return lines
