"""Catalog registration: bind names to datasets stored at a location.

Tables are external: dropping a name unbinds it and never deletes files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _quote_ident(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _quote_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                   options: dict[str, str] | None = None) -> None:
    """Bind ``name`` to the files at ``path``; does nothing if the name exists."""
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"{_quote_text(k)} {_quote_text(v)}" for k, v in options.items()) + ")"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote_ident(name)} USING {fmt}{opts} LOCATION {_quote_text(path)}"
    )


def drop_table(spark: SparkSession, name: str, if_exists: bool = True) -> None:
    """Unbind a name so it can be registered afresh; its files stay."""
    spark.sql(f"DROP TABLE {'IF EXISTS ' if if_exists else ''}{_quote_ident(name)}")


def _same_layout(spark: SparkSession, name: str, path: str, fmt: str) -> bool:
    """Whether a table has the format and columns of the files at ``path``."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote_ident(name)}")
    provider = described.where("col_name = 'Provider'").first()
    columns = lambda df: [(f.name, f.dataType) for f in df.schema]
    return (provider is not None and provider["data_type"].lower() == fmt.lower()
            and columns(spark.table(name)) == columns(spark.read.format(fmt).load(path)))


def repoint_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> None:
    """Point ``name`` at ``path``, registering it when absent.

    Readers resolving the name see either the old location or the new one,
    never a half-written folder, because the new folder is complete before
    the catalog is changed.  If the new files have another schema or format,
    the name is bound afresh, as a location alone would keep the old columns.
    """
    if table_exists(spark, name) and _same_layout(spark, name, path, fmt):
        spark.sql(f"ALTER TABLE {_quote_ident(name)} SET LOCATION {_quote_text(path)}")
        spark.catalog.refreshTable(name)
    else:
        drop_table(spark, name)
        register_table(spark, name, path, fmt)


def temp_view_sql(spark: SparkSession, sql: str, **views: DataFrame) -> DataFrame:
    """Run SQL, CTEs included, over DataFrames bound to view names."""
    for view_name, df in views.items():
        df.createOrReplaceTempView(view_name)
    return spark.sql(sql)


def scan_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a registered table by name."""
    return spark.table(name)
