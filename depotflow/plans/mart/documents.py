"""Export mart rows as JSON array documents and import those documents."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from depotflow.functions.json_values import (
    is_present,
    serialize_object,
    parse_object_array,
    quoted_or_bare_integer,
    get_string_value,
)
from depotflow.functions.text import parse_date
from depotflow.operators.latest import with_load_time
from depotflow.operators.sliced_window import SlicedWindow
from depotflow.plans.mart.loading import MART_KEY, refresh_and_deliver
from depotflow.plans.mart.reporting import to_report_rows
from depotflow.session import cached, materialize
from depotflow.sources.keyed_tables import KeyedTable
from depotflow.sources.register import LoadRegistry
from depotflow.sources.relational import StoredTable
from depotflow.sources.tables import Batch, Table

logger = logging.getLogger(__name__)

ELEMENT_FIELDS = ("wh_id", "dt_date", "total_qty_export")
ELEMENTS_PER_DOCUMENT = 1000

DOCUMENTS_SCHEMA = (
    "dt_load timestamp_ntz, doc_no bigint, n_elements int, doc_text string"
)
_INSERTED_ROWS_SCHEMA = (
    "wh_id bigint, dt_date date, total_qty_export bigint, doc_id bigint"
)


class ImportTables:
    """Tables that track an import: the load registry, document status and quarantine.

    Rejected documents are quarantined with their text and a null `element_no`. Rejected elements
    are quarantined with their original field values.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.register = LoadRegistry(spark, f"{folder}/register", "doc_id")
        self.status = Table(
            spark, f"{folder}/status", "doc_id bigint, status string, n_rows int"
        )
        self.quarantine = Table(
            spark,
            f"{folder}/quarantine",
            "doc_id bigint, element_no int, reason string, content string",
        )


def to_documents(
    versions_df: DataFrame, size: int = ELEMENTS_PER_DOCUMENT
) -> DataFrame:
    """Split each load into JSON arrays of up to `size` elements, ordered by `ELEMENT_FIELDS`."""
    window = SlicedWindow(versions_df.select("dt_load", *ELEMENT_FIELDS), ["dt_load"])
    element_json = to_json(
        struct(*ELEMENT_FIELDS), {"dateFormat": "yyyy-MM-dd'T00:00:00'"}
    )
    # Each row represents `n_copies` duplicates, which may span multiple documents.
    doc_no_expr = (
        f"explode(sequence(before div {size}, (before + n_copies - 1) div {size}))"
    )
    copy_count_expr = f"least(before + n_copies, (doc_no + 1) * {size}) - greatest(before, doc_no * {size})"
    segment = struct(
        "before",
        element_json.alias("element"),
        expr(copy_count_expr).cast("int").alias("n"),
    )
    return (
        window.with_totals(col("n_copies"))
        .withColumn("doc_no", expr(doc_no_expr))
        .groupBy("dt_load", "doc_no")
        .agg(sort_array(collect_list(segment)).alias("pieces"))
        .selectExpr(
            "*",
            "flatten(transform(pieces, p -> array_repeat(p.element, p.n))) as texts",
        )
        .selectExpr(
            "dt_load",
            "doc_no",
            "size(texts) as n_elements",
            "concat('[', array_join(texts, ','), ']') as doc_text",
        )
    )


def parse_documents(documents_df: DataFrame, all_or_nothing: bool = True) -> DataFrame:
    """Parse each document into typed `elements` and a rejection `reason` (null if accepted).

    The reason is 'empty' for null or empty text, 'malformed' for anything but a strict JSON array
    of objects, or 'unfit_value' if `all_or_nothing` is set and any element field fails to cast.
    """
    reason_expr = f"""
        case
            when doc_text is null or doc_text = '' then 'empty'
            when _objects is null or exists(_objects, object -> object is null) then 'malformed'
            when {all_or_nothing} and exists(elements, e -> e.unfit is not null) then 'unfit_value'
        end
    """
    json_objects = parse_object_array(col("doc_text"), ELEMENT_FIELDS)
    return (
        documents_df.withColumn("_objects", json_objects)
        .withColumn(
            "elements",
            zip_with(
                "_objects", transform("_objects", _cast_fields), _flag_cast_failures
            ),
        )
        .withColumn("reason", expr(reason_expr))
        .withColumn("doc_text", expr("if(reason is null, null, doc_text)"))
        .drop("_objects")
    )


def import_documents(
    documents_df: DataFrame, report_table: StoredTable, import_tables: ImportTables
) -> None:
    """Append the elements of new documents to the reporting table, all-or-nothing per document.

    Each `doc_id` is imported exactly once, even after a failure. Identical documents with different
    IDs are all imported. `doc_id` and `element_no` are stored if the table has those columns.
    """
    import_tables.register.load_new(
        documents_df,
        lambda new_df, batch: _append_documents(
            parse_documents(new_df), report_table, import_tables, batch
        ),
    )


def load_and_send_documents(
    mart: KeyedTable, reports_df: DataFrame, report_table: StoredTable, folder: str
) -> int:
    """Run the daily mart load, export it as documents and import them into the reporting table.

    Invalid elements are quarantined without rejecting their document. `folder` stores the latest
    load's `documents` table and the import tracking tables. Returns the number of rows imported.
    """
    documents_table = Table(
        reports_df.sparkSession, f"{folder}/documents", DOCUMENTS_SCHEMA
    )
    import_tables = ImportTables(reports_df.sparkSession, folder)

    def deliver_load(load_df: DataFrame, batch: Batch) -> int:
        documents_table.replace(to_documents(load_df), batch=batch)
        documents_df = documents_table.read().selectExpr(
            "xxhash64(dt_load, doc_no) as doc_id", "dt_load as sent_at", "doc_text"
        )
        return _append_documents(
            parse_documents(documents_df, all_or_nothing=False),
            report_table,
            import_tables,
            batch,
        )

    return refresh_and_deliver(mart, reports_df, deliver_load)


def insert_missing_keys(
    documents_df: DataFrame, mart: KeyedTable, import_tables: ImportTables
) -> DataFrame:
    """Insert the first element from new documents for each key missing from the mart.

    Returns the inserted rows with their `doc_id`. Existing rows are never updated.
    """
    inserted_dfs = [
        documents_df.sparkSession.createDataFrame([], _INSERTED_ROWS_SCHEMA).limit(0)
    ]

    def insert_batch(new_df: DataFrame, batch: Batch) -> None:
        with cached(parse_documents(new_df)) as parsed_df:
            elements_df = _explode_accepted_elements(parsed_df)
            existing_keys_df = mart.read().select(*MART_KEY)
            missing_df = materialize(
                _get_first_per_key(elements_df).join(
                    existing_keys_df, list(MART_KEY), "anti"
                )
            )
            mart.merge(with_load_time(missing_df), batch)
            null_key_df = elements_df.filter("wh_id is null or dt_date is null")
            content = to_json(struct(*ELEMENT_FIELDS))
            _record(
                import_tables,
                parsed_df,
                _to_quarantine_rows(null_key_df, "no_key", content),
                batch,
            )
        inserted_dfs.append(missing_df)

    import_tables.register.load_new(documents_df, insert_batch)
    return reduce(DataFrame.union, inserted_dfs)


def _get_first_per_key(elements_df: DataFrame) -> DataFrame:
    first_element = F.min(struct("sent_at", "doc_id", "element_no", "total_qty_export"))
    return (
        elements_df.dropna(subset=MART_KEY)
        .groupBy(*MART_KEY)
        .agg(first_element.alias("first"))
        .selectExpr(
            *MART_KEY, "nvl(first.total_qty_export, 0) total_qty_export", "first.doc_id"
        )
    )


def _append_documents(
    parsed_df: DataFrame,
    report_table: StoredTable,
    import_tables: ImportTables,
    batch: Batch,
) -> int:
    with cached(parsed_df):
        elements_df = _explode_accepted_elements(parsed_df)
        n_rows = report_table.append(
            to_report_rows(elements_df.filter("unfit is null")), batch
        )
        invalid_df = elements_df.filter("unfit is not null")
        _record(
            import_tables,
            parsed_df,
            _to_quarantine_rows(invalid_df, "unfit_value", col("unfit")),
            batch,
        )
    logger.info("imported %d elements", n_rows)
    return n_rows


def _cast_fields(fields: Column) -> Column:
    def parse_integer_field(name: str, data_type: str) -> Column:
        return (
            quoted_or_bare_integer(fields[name], data_type).cast("bigint").alias(name)
        )

    parsed_date = parse_date(get_string_value(fields["dt_date"])).alias("dt_date")
    return struct(
        parse_integer_field("wh_id", "int"),
        parsed_date,
        parse_integer_field("total_qty_export", "bigint"),
    )


def _flag_cast_failures(fields: Column, typed: Column) -> Column:
    """Add an `unfit` field to `typed`: the raw fields as JSON if any cast failed, else null."""
    cast_failed = lit(False)
    for name in ELEMENT_FIELDS:
        cast_failed |= typed[name].isNull() & is_present(fields[name])
    return typed.withField(
        "unfit", when(cast_failed, serialize_object(fields, ELEMENT_FIELDS))
    )


def _explode_accepted_elements(parsed_df: DataFrame) -> DataFrame:
    return (
        parsed_df.filter("reason is null")
        .select(
            "doc_id", "sent_at", posexplode("elements").alias("element_no", "element")
        )
        .select("doc_id", "sent_at", "element_no", "element.*")
    )


def _to_quarantine_rows(
    elements_df: DataFrame, reason: str, content: Column
) -> DataFrame:
    return elements_df.select("doc_id", "element_no", lit(reason), content)


def _record(
    import_tables: ImportTables,
    parsed_df: DataFrame,
    rejected_elements_df: DataFrame,
    batch: Batch,
) -> None:
    rejected_documents_df = parsed_df.filter("reason is not null").selectExpr(
        "doc_id", "int(null) as element_no", "reason", "doc_text as content"
    )
    import_tables.quarantine.append(
        rejected_documents_df.union(rejected_elements_df), batch
    )
    status_df = parsed_df.selectExpr(
        "doc_id",
        "if(reason is null, 'accepted', 'rejected') as status",
        "if(reason is null, size(filter(elements, e -> e.unfit is null)), 0) as n_rows",
    )
    import_tables.status.append(status_df, batch)
