"""Input table schemas and the item state codes used by the jobs.

An item is identified by its barcode (`shk_id`) and changes state (`state_id`) at a warehouse
(`wh_id`). `dt` is the event time and `dt_load` is the load time. All timestamps are timezone-naive.
"""

STATE_LOG_SCHEMA = """
    shk_id bigint, dt timestamp_ntz, is_deleted int, state_id string, wh_id bigint,
    dt_load timestamp_ntz
"""
MESSAGES_SCHEMA = (
    "partition_id bigint, msg_offset bigint, msg_ts timestamp_ntz, payload binary"
)
UPLOAD_LINES_SCHEMA = (
    "file_id bigint, line_no bigint, arrived_at timestamp_ntz, line_text string"
)
LAYER_SCHEMA = "shk_id bigint, state_id string, wh_id bigint, dt timestamp_ntz, dt_load timestamp_ntz"
PRODUCT_VOLUMES_SCHEMA = "nm_id bigint, volume_ml bigint"
CENTER_REPORTS_SCHEMA = """
    dt_date date, wh_id bigint, office_id bigint, qty_export bigint, qty_arrived bigint,
    qty_sort bigint, qty_third_party_shipment bigint, received_shks_qty bigint,
    dt_load timestamp_ntz
"""
EXPORT_MART_SCHEMA = (
    "wh_id bigint, dt_date date, total_qty_export bigint, dt_load timestamp_ntz"
)
IMPORT_DOCUMENTS_SCHEMA = "doc_id bigint, sent_at timestamp_ntz, doc_text string"

INPUT_SCHEMAS = {
    "state_log": STATE_LOG_SCHEMA,
    "state_messages": MESSAGES_SCHEMA,
    "state_csv_lines": UPLOAD_LINES_SCHEMA,
    "stage_log": LAYER_SCHEMA,
    "warehouses": "wh_id bigint, is_partner_sc int",
    "warehouse_names": "wh_id bigint, wh_name string",
    "partner_staff": "employee_id bigint, wh_id bigint",
    "shk_products": "shk_id bigint, nm_id bigint",
    "product_volumes": PRODUCT_VOLUMES_SCHEMA,
    "center_daily": CENTER_REPORTS_SCHEMA,
    "export_mart": EXPORT_MART_SCHEMA,
    "import_docs": IMPORT_DOCUMENTS_SCHEMA,
}

# Item-state message fields, in serialization order.
STATE_MESSAGE_SCHEMA = (
    "shk_id bigint, dt timestamp_ntz, is_deleted int, state_id string, wh_id int"
)
STATE_FIELD_TYPES = dict(field.split() for field in STATE_MESSAGE_SCHEMA.split(","))
STATE_FIELDS = tuple(STATE_FIELD_TYPES)

# The partition and offset that identify a message within its topic.
POSITION_COLUMNS = ("partition_id", "msg_offset")

# Quantities reported daily by each sorting centre.
QUANTITY_COLUMNS = (
    "qty_export",
    "qty_arrived",
    "qty_sort",
    "qty_third_party_shipment",
    "received_shks_qty",
)

ARRIVED = "ARV"
SORTED = "SRT"
DISPATCHED = "DSP"
HANDED_OVER = "HND"
LOST = "LST"
