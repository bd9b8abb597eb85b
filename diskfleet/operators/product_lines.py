"""Classification of drive models by a maintained table of prefixes, the longest match deciding.

The brand rules are a short list in code. Product lines come in thousands, nest in
each other and change without a release, so they are a table. A model string has at
most as many beginnings as the rules have lengths. Each distinct model is joined to
the rules by its beginnings, an ordinary join by equality, and keeps the longest that
exists. Records are only counted per model before that, so the join is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diskfleet.functions.brands import BRAND_RULES
from diskfleet.sources.tables import drive_days


def longest_prefixes(models: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule (``prefix``) that each distinct ``model`` starts with.

    Case and white space count, in models and rules alike. Models without a match
    and the null model are left out, as are null rules; an empty rule matches every
    model. Repeated rules change nothing.
    """
    rules = rules.select("prefix").where("prefix IS NOT NULL").distinct()
    # As many numbers as there are lengths, however many rules.
    lengths = F.array(*(F.lit(row[0]) for row in rules.select(F.length("prefix")).distinct().collect())).cast("array<int>")
    beginnings = (models.select("model").where("model IS NOT NULL").distinct()
                  .select("model", F.explode(lengths).alias("length")).where(F.length("model") >= F.col("length"))
                  .select("model", F.expr("left(model, length)").alias("prefix")))
    return beginnings.join(rules, "prefix").groupBy("model").agg(F.max_by("prefix", F.length("prefix")).alias("prefix"))


def product_line_summary(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Per longest matching ``prefix``: ``records``, distinct ``models`` and the sum of ``failure``; null gathers the rest."""
    models = records.groupBy("model").agg(F.count(F.lit(1)).alias("records"), F.sum("failure").alias("failure"))
    return (models.join(longest_prefixes(models, rules), "model", "left").groupBy("prefix")
            .agg(F.sum("records").alias("records"), F.count("model").alias("models"), F.sum("failure").cast("bigint").alias("failure")))


def model_line_rules(records: DataFrame) -> DataFrame:
    """A first table of rules to maintain: the brands' prefixes, and every model of more than 6 characters without its last 4."""
    brands = records.sparkSession.createDataFrame([(prefix,) for prefixes, _ in BRAND_RULES for prefix in prefixes], "prefix string")
    lines = records.where(F.length("model") > 6).select(F.expr("left(model, length(model) - 4)").alias("prefix"))
    return brands.union(lines).distinct()


def product_line_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, models and failures of every product line, with rules made from the records' own models."""
    records = drive_days(spark, tables_dir)
    return product_line_summary(records, model_line_rules(records))


PRODUCT_LINE_RULES_SQL = """
WITH rules AS (
  SELECT unnest(['CT', 'DELLBOSS', 'HGST', 'ST', 'Seagate', 'TOSHIBA', 'WDC']) AS prefix
  UNION SELECT left(model, length(model) - 4) FROM drive_days WHERE length(model) > 6),
m AS (SELECT model, count(*) AS records, sum(failure) AS failure FROM drive_days GROUP BY model),
found AS (SELECT m.model, arg_max(prefix, length(prefix)) AS prefix FROM m JOIN rules ON starts_with(m.model, prefix) GROUP BY m.model)
SELECT prefix, CAST(sum(records) AS BIGINT) AS records, count(m.model) AS models, CAST(sum(failure) AS BIGINT) AS failure
FROM m LEFT JOIN found ON m.model = found.model GROUP BY prefix
"""
