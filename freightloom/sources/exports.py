"""Load the ERP's CSV exports into typed tables, recording the outcome of every line.

An export is a ``.csv`` file, or a ``.csv`` folder of consecutive parts. Its name starts with its
type, as in ``orders_000010.csv``. The first line is a header and no record spans lines. Large
files are read in parallel splits, and lines are numbered without shuffling a file into a single
partition. Stats are tracked per part, so a late-arriving part is appended to its export.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, instr, monotonically_increasing_id, substr

from freightloom.functions import csv_fields
from freightloom.functions.columns import with_columns, named
from freightloom.operators.frames import create_literal_df
from freightloom.operators.joins import lookup_join
from freightloom.schemas import RAW_TABLE_FIELDS, SCHEMAS, TEXT
from freightloom.sources.files import Location
from freightloom.sources.scratch import materialize, work_folder
from freightloom.sources.store import Store, WrittenTable

# Maps each export type to its target raw table.
EXPORT_KINDS = {
    "products": "raw_products",
    "suppliers": "raw_suppliers",
    "orders": "raw_orders",
    "inventory_status": "raw_inventory",
    "delivery_incidents": "raw_incidents",
}
QUARANTINE_TABLE = "rejected_lines"
FILE_STATS_TABLE = "export_files"
LINE_METADATA_COLUMNS = ("load_seq", "source_table", "file_name", "line_no")

_LINE_COUNTS = {
    "skipped_lines": "count_if(outcome = 'skipped')",
    "accepted_rows": "count_if(outcome = 'accepted')",
    "rejected_rows": "count_if(outcome = 'rejected')",
    "null_fields": "coalesce(sum(array_size(filter(fields, value -> value IS NULL))), 0)",
    "empty_fields": "coalesce(sum(array_size(filter(fields, value -> value = ''))), 0)",
}


def scan_exports(
    spark: SparkSession, folder: str, *, stream: bool = False
) -> DataFrame:
    """Read each line in the folder as ``line_text``, with its source ``export`` and split."""
    reader = (spark.readStream if stream else spark.read).schema("value string")
    text_df = reader.text(str(folder), lineSep="\n", recursiveFileLookup=True)
    prefix = Location(spark, folder).url_path() + "/"
    url = col("_metadata.file_path")
    lines_df = text_df.select(
        "value",
        substr(url, instr(url, prefix) + len(prefix)).alias("part"),
        col("_metadata.file_block_start").alias("split_start"),
    )
    return lines_df.selectExpr(
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
        "if(contains(part, '.csv/'), substring_index(part, '.csv/', 1) || '.csv', part) AS export",
        "part",
        "split_start",
    )


def number_lines(
    lines_df: DataFrame, file_stats_df: DataFrame, last_load_seq: int, folder: str
) -> DataFrame:
    """Add ``LINE_METADATA_COLUMNS`` using ``scanned``, an ID that is consecutive within a split.

    Files are numbered in name order, after the parts already in ``file_stats_df``. The window
    functions that compute line offsets process only one row per split. The offsets are
    materialized in ``folder`` so that a small result can be joined without a shuffle.

    If an export's first part arrives late, a data record has already been skipped as its header.
    That record replaces the real header, so each line is counted exactly once.
    """
    split_keys = ["part", "split_start"]
    preceding_frame = "ORDER BY export, part, split_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    export_offset = f"sum(size) OVER (PARTITION BY export {preceding_frame})"
    export_stats_df = file_stats_df.groupBy("export").agg(
        *named(
            loaded_lines="sum(skipped_lines + accepted_rows + rejected_rows)",
            leading_part="min(part)",
            skipped_line="min_by(first_line, part)",
        )
    )
    offsets_df = (
        lines_df.groupBy("export", *split_keys)
        .agg(*named(size="count(*)", first_scanned="min(scanned)"))
        .join(export_stats_df, "export", "left")
        .selectExpr(
            *split_keys,
            "first_scanned",
            f"zeroifnull({export_offset}) + zeroifnull(loaded_lines) AS before_in_file",
            f"zeroifnull(sum(size) OVER ({preceding_frame})) + {last_load_seq} AS before_in_load",
            f"if({export_offset} IS NULL AND part < leading_part, skipped_line, NULL) AS owed_line",
            "url_decode(replace(export, '+', '%2B')) AS file_name",
            f"regexp_extract(export, '(?:^|/)({'|'.join(EXPORT_KINDS)})[^/]*$') AS source_table",
        )
    )
    return lookup_join(
        lines_df, materialize(offsets_df, folder), split_keys
    ).selectExpr(
        "export",
        "part",
        "if(split_start = 0 AND scanned = first_scanned, line_text, NULL) AS first_line",
        "before_in_load + scanned - first_scanned + 1 AS load_seq",
        "source_table",
        "file_name",
        "int(before_in_file + scanned - first_scanned + 1) AS line_no",
        "coalesce(if(scanned = first_scanned, owed_line, NULL), line_text) AS line_text",
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Add each line's ``outcome``: 'skipped', 'accepted' or 'rejected'.

    Accepted lines have their values in ``fields``; rejected ones keep ``line_text`` and get a
    ``reason``. Headers and empty lines are skipped.
    """
    raw_fields_df = with_columns(
        lines_df, written=csv_fields.extract_raw_fields("line_text")
    )
    parsed_df = with_columns(raw_fields_df, fields=csv_fields.unquote_fields("written"))
    reason_cases = " ".join(
        f"WHEN '{kind}' THEN {_rejection_reason(kind)}" for kind in EXPORT_KINDS
    )
    validated_df = with_columns(
        parsed_df,
        reason=f"CASE source_table {reason_cases} ELSE 'unknown source table' END",
    )
    classified_df = with_columns(
        validated_df,
        outcome="""CASE WHEN line_no = 1 OR coalesce(line_text, '') = '' THEN 'skipped'
                        WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END""",
    )
    return with_columns(
        classified_df,
        fields="CASE WHEN outcome = 'accepted' THEN fields END",
        line_text="CASE WHEN outcome = 'rejected' THEN line_text END",
        reason="CASE WHEN outcome = 'rejected' THEN reason END",
    ).drop("written")


def _rejection_reason(kind: str) -> str:
    """Build a SQL expression for a line's rejection reason, null if it is valid for ``kind``."""
    schema = RAW_TABLE_FIELDS[EXPORT_KINDS[kind]]
    type_checks = " ".join(
        f"WHEN fields[{position}] IS NOT NULL"
        f" AND {csv_fields.parse_typed_value(f'fields[{position}]', column.dataType)} IS NULL"
        f" THEN '{column.name} is no {column.dataType.typeName()}'"
        for position, column in enumerate(schema)
        if column.dataType != TEXT
    )
    return f"""CASE
        WHEN NOT {csv_fields.is_well_quoted("line_text", "written")} THEN 'stray or unclosed quote'
        WHEN size(fields) < {len(schema)} THEN 'too few fields'
        WHEN size(fields) > {len(schema)} THEN 'too many fields'
        {type_checks} END"""


def build_typed_tables(validated_df: DataFrame) -> dict[str, DataFrame]:
    """Cast accepted records into the five raw tables, keeping load order, file and line number."""
    tables = {}
    for kind, table in EXPORT_KINDS.items():
        cast_exprs = (
            f"CAST(fields[{position}] AS {column.dataType.simpleString()}) AS {column.name}"
            for position, column in enumerate(RAW_TABLE_FIELDS[table])
        )
        accepted_df = validated_df.filter(
            f"outcome = 'accepted' AND source_table = '{kind}'"
        )
        tables[table] = accepted_df.selectExpr(
            "load_seq", "file_name", "line_no", *cast_exprs
        )
    return tables


def route_lines(validated_df: DataFrame) -> dict[str, DataFrame]:
    """Route lines to the raw tables or ``QUARANTINE_TABLE``, with counts in ``FILE_STATS_TABLE``."""
    rejected_df = validated_df.filter("outcome = 'rejected'").select(
        *LINE_METADATA_COLUMNS, "line_text", "reason"
    )
    file_stats_df = validated_df.groupBy(
        "export", "part", "source_table", "file_name"
    ).agg(
        *named(
            **_LINE_COUNTS, last_load_seq="max(load_seq)", first_line="max(first_line)"
        )
    )
    return build_typed_tables(validated_df) | {
        QUARANTINE_TABLE: rejected_df,
        FILE_STATS_TABLE: file_stats_df,
    }


def empty_export_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Return empty tables with the schemas that ``route_lines`` produces."""
    schema = f"export string, part string, first_line string, {SCHEMAS['export_lines'].toDDL()}"
    return route_lines(validate_lines(create_literal_df(spark, [], schema).limit(0)))


def write_new_splits(
    store: Store, scan_df: DataFrame, metadata_df: DataFrame | None = None
) -> list[WrittenTable]:
    """Write the scanned parts that have not been loaded yet and return the tables to publish.

    If the source numbers its own lines, pass ``metadata_df`` with the ``LINE_METADATA_COLUMNS``
    for each ``export`` and ``position``. Otherwise numbering continues from the last loaded line.
    """
    is_initial_load = FILE_STATS_TABLE not in store
    file_stats_df = (empty_export_tables(store.spark) if is_initial_load else store)[
        FILE_STATS_TABLE
    ]
    lines_df = scan_df.withColumn("scanned", monotonically_increasing_id())
    last_load_seq = file_stats_df.agg(F.max("last_load_seq")).first()[0] or 0
    with work_folder(store.spark) as folder:
        # Numbering reads the lines twice, and a second scan could split the files differently.
        lines_df = materialize(
            lookup_join(lines_df, file_stats_df.select("part"), ["part"], "left_anti"),
            folder,
        )
        if not is_initial_load and lines_df.isEmpty():
            return []
        lines_df = number_lines(lines_df, file_stats_df, last_load_seq, folder)
        if metadata_df is not None:
            positioned_df = with_columns(lines_df, position="line_no").drop(
                *LINE_METADATA_COLUMNS
            )
            lines_df = lookup_join(positioned_df, metadata_df, ["export", "position"])
        return store.append_all(
            route_lines(materialize(validate_lines(lines_df), folder))
        )


def load_exports(
    store: Store, folder: str, metadata_df: DataFrame | None = None
) -> None:
    """Append a folder of exports to the store in one release, skipping files already loaded."""
    tables = write_new_splits(store, scan_exports(store.spark, folder), metadata_df)
    if tables:
        store.publish(tables)


def read_file_stats(store: Store) -> DataFrame:
    """Return per-file counts of skipped, accepted and rejected lines, and null and empty fields."""
    totals = {name: f"sum({name})" for name in _LINE_COUNTS}
    return (
        store[FILE_STATS_TABLE]
        .groupBy("source_table", "file_name")
        .agg(*named(**totals))
    )
