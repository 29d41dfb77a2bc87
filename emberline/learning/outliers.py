"""Score outliers within each situation to catch data entry errors that validation rules miss.

Each measure is binned into log2 buckets. A record's surprisal for a measure is the rarity of its
bucket relative to the most frequent bucket for its situation, in bits. Its score is the sum over
all measures (histogram-based outlier score, HBOS; Goldstein and Dengel, 2012).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.operators.skew import broadcast_if_small
from emberline.schema import RAW_KEY
from emberline.sources.scratch import materialize

MEASURES = {
    "units": "double(suppressionunits)",
    "minutes": "bigint(closedttm - alarmdttm) / 60",
    "loss": """coalesce(double(estimatedpropertyloss) + double(estimatedcontentsloss),
                        double(estimatedpropertyloss), double(estimatedcontentsloss))""",
}

# Pseudo-count that smooths situations with few records toward the global distribution.
PRIOR_RECORDS = 5

# Sentinel bucket for nulls, far outside the range of real bucket indices.
_MISSING_BUCKET = 9999


def score_records(raw: DataFrame) -> DataFrame:
    """Return each record's measures, `score` and top contributing measure, highest score first."""
    bucket_exprs = [
        f"coalesce(int(sign({name}) * ceil(log2(1 + abs({name})))), {_MISSING_BUCKET})"
        for name in MEASURES
    ]
    bucketed_df = raw.selectExpr(
        *RAW_KEY,
        "primarysituation",
        # Use only the leading code, so that spelling variants of a label are grouped together.
        r"coalesce(regexp_extract(primarysituation, r'^\s*(\w*)'), '') AS situation",
        *(f"{sql_expr} AS {name}" for name, sql_expr in MEASURES.items()),
    ).withColumn("bands", F.expr(f"array({', '.join(bucket_exprs)})"))
    surprisal_exprs = {
        name: f"surprises[struct({index} AS measure, bands[{index}] AS band)]"
        for index, name in enumerate(MEASURES)
    }
    contributions = (
        f"struct({bits} AS bits, '{name}' AS name)"
        for name, bits in surprisal_exprs.items()
    )
    return (
        bucketed_df.join(
            broadcast_if_small(materialize(_surprisal_by_situation(bucketed_df))),
            "situation",
        )
        .selectExpr(
            *RAW_KEY,
            "primarysituation",
            *MEASURES,
            f"{' + '.join(surprisal_exprs.values())} AS score",
            f"greatest({', '.join(contributions)}).name AS most_unusual",
        )
        .orderBy(F.desc("score"), *RAW_KEY)
    )


def _surprisal_by_situation(bucketed_df: DataFrame) -> DataFrame:
    """Map (measure, bucket) to surprisal in bits per situation. Log2 buckets keep the map small."""

    def count_by(*columns: str) -> Column:
        return F.sum("count").over(Window.partitionBy(*columns))

    weight = F.col("count") + PRIOR_RECORDS * count_by("measure", "band") / count_by(
        "measure"
    )
    max_weight = F.max("weight").over(Window.partitionBy("situation", "measure"))
    return (
        bucketed_df.select("situation", F.posexplode("bands").alias("measure", "band"))
        .groupBy("situation", "measure", "band")
        .count()
        .withColumn("weight", weight)
        .withColumn("bits", F.log2(max_weight / F.col("weight")))
        .withColumn("entry", F.struct(F.struct("measure", "band"), "bits"))
        .groupBy("situation")
        .agg(F.map_from_entries(F.collect_list("entry")).alias("surprises"))
    )
