"""Row-level data quality rules for the stored snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.text import is_repo_name
from tagtide.functions.times import parse_utc_date
from tagtide.operators.skew import find_hot_keys_from_counts, salted_join
from tagtide.operators.stars import is_star
from tagtide.sources.scratch import materialize


def get_validation_rules(source: str) -> dict[str, Column]:
    """Return a mapping of rule name to failure condition for ``source``."""
    if source == "stars":
        return {
            "bad_type": ~is_star(),
            "bad_repo": ~is_repo_name(F.col("repo")),
            "bad_time": parse_utc_date(F.col("created_at")).isNull(),
        }
    common_rules = {
        "repeated_id": F.col("rows_with_id").isNotNull(),
        "no_title": F.coalesce("title", F.lit("")) == "",
    }
    if source == "articles":
        return common_rules | {
            "bad_count": _is_null_or_negative("reactions")
            | _is_null_or_negative("comments"),
            "bad_time": parse_utc_date(F.col("published_at")).isNull(),
            "no_tags": F.coalesce(F.array_size("tags"), F.lit(0)) == 0,
        }
    if source == "stories":
        return common_rules | {
            "bad_count": _is_null_or_negative("score")
            | _is_null_or_negative("comments"),
            "bad_time": _is_null_or_negative("time"),
            "no_id": F.col("id").isNull(),
        }
    raise ValueError(f"There are no rules for {source}")


def with_broken_rules(df: DataFrame, source: str) -> DataFrame:
    """Validate each row, adding ``broken_rules`` and a ``verdict`` of passed or quarantined."""
    rules = get_validation_rules(source)
    columns = df.columns
    if "repeated_id" in rules:
        id_counts = df.groupBy("id").agg(F.count("*").alias("rows_with_id"))
        duplicate_ids = materialize(id_counts.filter(F.col("rows_with_id") > 1))
        hot_keys = find_hot_keys_from_counts(duplicate_ids, ["id"], "rows_with_id")
        df = salted_join(df, duplicate_ids, ["id"], "left", hot_keys)
    failed_rules = F.array_compact(
        F.array(*[F.when(condition, rule) for rule, condition in rules.items()])
    )
    verdict = F.when(F.array_size("broken_rules") == 0, "passed").otherwise(
        "quarantined"
    )
    return df.select(*columns, failed_rules.alias("broken_rules")).withColumn(
        "verdict", verdict
    )


def count_rule_failures(validated: DataFrame, source: str) -> DataFrame:
    """Summarize the output of :func:`with_broken_rules` as ``(source, rule, checked, failed)``."""
    rule_names = list(get_validation_rules(source))
    totals = validated.agg(
        F.count("*").alias("checked"),
        *[
            F.count_if(F.array_contains("broken_rules", rule)).alias(rule)
            for rule in rule_names
        ],
    )
    per_rule = totals.unpivot("checked", rule_names, "rule", "failed")
    return per_rule.select(F.lit(source).alias("source"), "rule", "checked", "failed")


def _is_null_or_negative(col_name: str) -> Column:
    return F.col(col_name).isNull() | (F.col(col_name) < 0)
