"""Table profiles: null counts, repeated rows, column overviews and feature correlations.

Every profile reads each table once: all per-column counts of a table come
from a single aggregate, and correlations and regressions from one pass that
leaves a few sums for each task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.moments import column_moments
from cadenza.schemas import CORRELATION_COLUMNS, DOCUMENT_SCHEMAS


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, rows, nulls)`` for every top-level column of each table.

    Only a column that is itself null counts; NaN, empty strings and empty or
    null-holding lists and structs do not.
    """
    parts = []
    for name, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)],
        )
        stack = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(df.columns)])
        )
        parts.append(
            counts.select(F.lit(name).alias("table_name"), "rows", stack.alias("c")).select(
                "table_name", "c.column_name", "rows", "c.nulls"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Each distinct whole row that occurs at least twice, with ``occurrences``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("occurrences")).filter("occurrences > 1")


def table_overview(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, position, column_name, data_type, rows)`` for each table and column.

    Column metadata comes from the schema; each row count is one count job.
    """
    rows = []
    for name, df in tables.items():
        total = df.count()
        rows += [(name, i + 1, f.name, f.dataType.simpleString(), total) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string, rows bigint")


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Row count, per-column nulls and repeated-row counts of one table, one row per column.

    One shuffle: rows are grouped whole, and every figure is then summed over
    the groups (a column's nulls are the sizes of the groups where it is null).
    """
    columns = df.columns
    groups = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_k"))
    k = F.col("_k")
    figures = groups.agg(
        F.sum(k).cast("bigint").alias("rows"),
        F.count_if(k > 1).alias("duplicate_groups"),
        F.coalesce(F.sum(F.when(k > 1, k - 1)), F.lit(0)).cast("bigint").alias("duplicate_extra"),
        *[F.coalesce(F.sum(F.when(F.col(c).isNull(), k)), F.lit(0)).cast("bigint").alias(f"n{i}") for i, c in enumerate(columns)],
    )
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                    F.col(f"n{i}").alias("nulls"),
                )
                for i, c in enumerate(columns)
            ]
        )
    )
    return figures.select(
        F.lit(name).alias("table_name"), F.coalesce("rows", F.lit(0)).alias("rows"), "duplicate_groups", "duplicate_extra", stack.alias("c")
    ).select("table_name", "c.column_name", "c.data_type", "rows", "c.nulls", "duplicate_groups", "duplicate_extra")


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = [profile_table(name, df) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def correlation_matrix(df: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pairwise-complete Pearson correlation of every ordered pair of ``columns``.

    NaN counts as missing. ``r`` is null when fewer than two complete rows
    exist or either column is constant over them; ``r(a, a)`` is 1 or null.
    """
    width = len(columns)
    n, mean_a, mean_b, s_aa, s_bb, s_ab = np.zeros((6, width, width))
    for part in column_moments(df, columns):
        own = np.ix_(part.columns, part.columns)
        a, b = np.broadcast_arrays(part.mean[:, None], part.mean[None, :])
        variance = np.diag(part.products)
        before, total = n[own], n[own] + part.n
        delta_a, delta_b, share = a - mean_a[own], b - mean_b[own], before * part.n / total
        s_aa[own] += variance[:, None] + share * delta_a**2
        s_bb[own] += variance[None, :] + share * delta_b**2
        s_ab[own] += part.products + share * delta_a * delta_b
        # The first part's mean is taken as it is, so that a constant column stays exactly constant.
        mean_a[own] = np.where(before == 0, a, mean_a[own] + delta_a * part.n / total)
        mean_b[own] = np.where(before == 0, b, mean_b[own] + delta_b * part.n / total)
        n[own] = total
    varied = (s_aa > 0) & (s_bb > 0)
    r = s_ab / np.sqrt(np.where(varied, s_aa * s_bb, 1))
    rows = [
        (a, b, (1.0 if i == j else float(r[i, j])) if varied[i, j] else None) for i, a in enumerate(columns) for j, b in enumerate(columns)
    ]
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, r double")


def popularity_drivers(df: DataFrame, target: str = "track_popularity") -> DataFrame:
    """How ``target`` changes with each audio feature while all others stay equal: ``(feature, coefficient, r2, n)``.

    Least squares over the rows in which every value is known, with the features
    standardised; of equally good solutions the one with the smallest
    coefficients, so constant features get 0 and features that follow from each
    other share their effect. ``r2`` is null if ``target`` is constant.
    """
    features = [c for c in CORRELATION_COLUMNS if c != target]
    whole = [m for m in column_moments(df, [*features, target]) if len(m.columns) == len(features) + 1]
    kind = "feature string, coefficient double, r2 double, n bigint"
    if not whole:
        return df.sparkSession.createDataFrame([(f, None, None, 0) for f in features], kind)
    covariance = whole[0].products / whole[0].n
    spread = np.sqrt(np.diag(covariance)[:-1])
    scale = np.where(spread > 0, 1 / np.where(spread > 0, spread, 1), 0)
    with_target = scale * covariance[:-1, -1]
    coefficients = np.linalg.pinv(scale[:, None] * covariance[:-1, :-1] * scale, rcond=1e-12, hermitian=True) @ with_target
    variance = covariance[-1, -1]
    r2 = float(coefficients @ with_target / variance) if variance > 0 else None
    return df.sparkSession.createDataFrame([(f, float(c), r2, whole[0].n) for f, c in zip(features, coefficients)], kind)


def declared_columns(collection: str) -> list[str]:
    return DOCUMENT_SCHEMAS[collection].fieldNames()


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _null_count_sql(table: str, collection: str, view: str) -> str:
    cols = declared_columns(collection)
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM {view}"
        for c in cols
    )


NULL_COUNTS_SQL = "\nUNION ALL ".join(
    _null_count_sql(t, t, v)
    for t, v in (("artists", "artist_docs"), ("albums", "album_docs"), ("tracks", "track_docs"), ("features", "feature_docs"))
)

DUPLICATE_ROWS_SQL = f"""
SELECT {", ".join(declared_columns("tracks"))}, count(*) AS occurrences FROM track_docs
GROUP BY {", ".join(declared_columns("tracks"))} HAVING count(*) > 1"""
