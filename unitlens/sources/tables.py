"""Warehouse tables: explicit schemas and a reader.

Tables are read with declared schemas so that a changed extract fails loudly
instead of silently re-typing a code column.  The one exception is the wide
availability table, whose ``Year<k>`` columns are data-dependent and are
discovered from the file footer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RESEARCH_TEXT_MEASURES = (
    "pct_schlr_rsch_index", "rank_schlr_rsch_index", "aau_prog_in_discipline",
    "pct_citations_per_publication", "pct_journal_pubs_per_faculty", "pct_citations_per_faculty",
    "national_academy_members", "pct_grants_per_faculty", "pct_grant_dollars_per_faculty",
    "pct_dollars_per_grant", "pct_awards_per_faculty", "pct_conf_proceed_per_faculty",
    "pct_books_per_faculty",
)

SCHEMAS: dict[str, T.StructType] = {
    "colleges": _schema(("level_3_code", S), ("level_3_rc_administering_name", S)),
    "departments": _schema(("level_4_code", S), ("level_4_display_name", S), ("manage_level_3", S)),
    "fiscal_years": _schema(("year_id", I), ("year_name", S)),
    "unit_metrics": _schema(("rowid", I), ("variable", S), ("typea", S), ("subtype", S),
                            ("type", S), ("suborder", I)),
    "report_parameters": _schema(("parameter_name", S), ("parameter_value_text", S)),
    "glossary": _schema(("section", S), ("term", S), ("definition", S)),
    "leaf_units": _schema(("atoms", S), ("level4", S), ("level3", S)),
    "unit_crosswalk": _schema(("detail_text", S), ("aggregated_unit_code", S)),
    "unit_facts": _schema(("year_id", I), ("row_id", I), ("auc_id", S), ("value", D),
                          ("loaded_at", TS)),
    "student_entries": _schema(
        ("pid", S), ("cohort", I), ("student_level", S), ("level_entry_status", S),
        ("entrant_summer_fall", S), ("entry_term_code", S), ("college_first", S),
        ("college_first_name", S), ("dept_first", S), ("dept_first_name", S),
        ("persist1", D), ("persist2", D), ("persist3", D), ("grad4", D), ("grad5", D), ("grad6", D),
        ("graduating_cohort", S), ("college_degree", S), ("college_degree_name", S),
        ("dept_degree", S), ("dept_degree_name", S), ("ttd_in_years", D)),
    "positions": _schema(
        ("position_id", L), ("cyear", S), ("mau_code", S), ("dept_code", S), ("anl_sal", D),
        ("emp_sgrp_cd", S), ("facstafposflag", I), ("temponcall", S), ("ltd", S),
        ("emp_cat_cd_1", S), ("employee_category", S), ("res_status_cd", S), ("ethnc_cd", S),
        ("ethnc_nm", S), ("racial_cat_cd_1", S), ("racial_cat_nm_1", S), ("racial_cat_cd_2", S)),
    "program_research": _schema(
        ("version", S), ("year", S), ("college", S), ("phd_program", S), ("taxonomy", S),
        ("faculty_in_prog", S), ("prog_in_mult_taxonomies", S),
        *[(m, S) for m in RESEARCH_TEXT_MEASURES]),
    "dept_research": _schema(
        ("year", S), ("college", S), ("dept", S), ("taxonomy", S), ("prog_in_mult_taxonomies", S),
        *[(m, S) for m in RESEARCH_TEXT_MEASURES]),
}

# Tables whose columns are discovered rather than declared.
DISCOVERED = ("availability",)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Read one warehouse table from ``base`` with its declared schema.

    ``fmt='jdbc'`` reads ``name`` from a database instead; ``options`` then carries
    ``url`` and, for parallel reads, ``partitionColumn``/``lowerBound``/``upperBound``/
    ``numPartitions``.  The declared schema reaches the JDBC reader as its
    ``customSchema`` unless the caller gives one.
    """
    if fmt == "jdbc":
        opts = dict(options or {})
        if name in SCHEMAS:
            ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[name].fields)
            opts.setdefault("customSchema", ddl)
        return spark.read.format("jdbc").options(**opts).option("dbtable", name).load()
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    if options:
        reader = reader.options(**options)
    return reader.format(fmt).load(table_path(base, name) if fmt == "parquet" else f"{base}/{name}")


class Warehouse:
    """Lazily opened tables of one warehouse extract.

    A job builds every input from one ``Warehouse``, so each table is scanned by
    a single DataFrame lineage; derived frames are memoised on the instance so a
    report that needs the same intermediate twice plans it once and Spark can
    reuse the exchange.
    """

    def __init__(self, spark: SparkSession, base: str, fmt: str = "parquet",
                 options: dict[str, str] | None = None,
                 table_options: dict[str, dict[str, str]] | None = None):
        """``options`` go to every table's reader (for JDBC: ``url``, ``user``, ``fetchsize``);
        ``table_options`` add per-table ones, such as ``partitionColumn``, ``lowerBound``,
        ``upperBound`` and ``numPartitions`` for a parallel read of a large table."""
        self.spark = spark
        self.base = base
        self.fmt = fmt
        self.options = dict(options or {})
        self.table_options = {k: dict(v) for k, v in (table_options or {}).items()}
        self._tables: dict[str, DataFrame] = {}
        self._memo: dict[object, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            opts = {**self.options, **self.table_options.get(name, {})}
            self._tables[name] = scan_table(self.spark, self.base, name, self.fmt, opts or None)
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name in SCHEMAS or name in DISCOVERED:
            return self.table(name)
        raise AttributeError(name)

    def memo(self, key: object, build) -> DataFrame:
        """Return the frame stored under ``key``, building it once."""
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def put(self, key: object, df: DataFrame) -> None:
        """Store ``df`` under ``key``; later reports that ask for the key read it (a materialised copy)."""
        self._memo[key] = df


def _sql_literal(value, sql_type: str) -> str:
    if value is None:
        return f"CAST(NULL AS {sql_type})"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"CAST({value!r} AS {sql_type})"


def literal_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small configuration table built as JVM literals (no Python workers, no RDD).

    ``schema`` is ``"name type, name type"``; used for catalog lookups whose size is
    fixed by configuration, never for data.  Built as one SQL expression so it
    costs a single call into the JVM.
    """
    from pyspark.sql import functions as F
    fields = [f.strip().split() for f in schema.split(",")]
    structs = ", ".join(
        "named_struct(" + ", ".join(f"'{n}', {_sql_literal(v, t)}" for v, (n, t) in zip(row, fields)) + ")"
        for row in rows)
    return spark.range(1).select(F.expr(f"inline(array({structs}))"))
