"""Column names and labels for the purchase tables, in Spanish to match the source feeds."""

from datetime import date

# Default as-of date for calculating the age of open orders.
DEFAULT_AS_OF = date(2025, 6, 16)
# Default start date for the daily reports.
DEFAULT_FIRST_DAY = date(2024, 1, 1)

INVOICE = "factura"
LOAD_TIME = "fecha_carga"
SOURCE_FILE = "nombre_archivo"

# Pattern for a well-formed invoice ID: <series>-<number>.
NUMBERED_INVOICE = r"\A[A-Za-z0-9]+-[0-9]{1,18}\z"

# Sales channels, as stored in tipo_compra.
IN_STORE = "Presencial"
ONLINE = "Online"

# Order status codes and their labels.
STATUS_LABELS = {
    1: "Creado",
    2: "En Curso",
    3: "Programado",
    4: "Cancelado",
    5: "Entregado",
}
UNKNOWN_STATUS = "No Definido"
CREATED, IN_PROGRESS, SCHEDULED, CANCELLED, DELIVERED = STATUS_LABELS.values()
OPEN_STATUSES = (CREATED, IN_PROGRESS, SCHEDULED)

# CDC change type for deletes, and the status recorded in a deleted order's history.
DELETE = "D"
DELETED_STATUS = "Eliminado"

# Source date formats: one for the order date, two for the ship and delivery dates.
ORDER_DATE_FORMAT = "yyyy-MM-dd"
LOGISTICS_DATE_FORMATS = ("dd/MM/yyyy", "dd-MM-yy")

# Identity document types as (label, length, prefix). Shorter numbers are missing leading zeros.
DOCUMENT_TYPES = (("DNI", 8, ""), ("RUC10", 11, "10"), ("RUC20", 11, "20"))
DOCUMENT_MIN_LENGTH = 8

# Aging buckets for open orders: inclusive upper bounds in days, and all three bucket labels.
AGE_BOUNDS = (3, 7)
AGE_LABELS = ("[0 – 3 días]", "[4 – 7 días]", "[más de 8 días]")
# Columns that depend on the as-of date.
AGE_COLUMNS = ("dias_abierto", "grupo_dias_abierto")

# Fields provided by the source feeds.
PURCHASE_FIELDS = (
    "venta_id",
    "factura",
    "fecha_orden",
    "fecha_entrega",
    "fecha_envio",
    "estado",
    "cliente_code",
    "tipo_cliente",
    "nombres",
    "apellidos",
    "vendedor",
    "departamento",
    "metodo_pago",
)
DETAIL_FIELDS = (
    "detalle_id",
    "factura",
    "oferta_id",
    "categoria",
    "subcategoria",
    "producto",
    "unidades",
    "precio_unitario",
)

# Column order of the stored tables. Each table also has LOAD_TIME as its last column.
BRONZE_PURCHASE_COLUMNS = (*PURCHASE_FIELDS, "tipo_compra")
SILVER_PURCHASE_COLUMNS = (
    "venta_id",
    "factura",
    "tipo_compra",
    "fecha_orden",
    "fecha_entrega",
    "fecha_envio",
    "estado",
    "cliente_id",
    "tipo_documento",
    "num_documento",
    "nombre_cliente",
    "tipo_cliente",
    "vendedor",
    "departamento",
    "metodo_pago",
    "dias_abierto",
    "grupo_dias_abierto",
)
SILVER_DETAIL_COLUMNS = (
    "detalle_id",
    "factura",
    "oferta_id",
    "categoria",
    "subcategoria",
    "producto",
    "unidades",
    "subtotal",
)
FACT_PURCHASE_COLUMNS = (
    "venta_id",
    "factura",
    "fecha_orden",
    "fecha_envio",
    "estado",
    "metodo_pago",
    "grupo_dias_abierto",
    "cliente_id",
    "tipo_documento",
    "num_documento",
    "nombre_cliente",
    "tipo_cliente",
    "vendedor",
    "departamento",
)
FACT_LINE_COLUMNS = (
    "detalle_id",
    "categoria",
    "subcategoria",
    "producto",
    "unidades",
    "subtotal",
)
FACT_COLUMNS = (*FACT_PURCHASE_COLUMNS, *FACT_LINE_COLUMNS)


def _build_ddl(columns: tuple[str, ...], **type_overrides: str) -> str:
    return ", ".join(f"{name} {type_overrides.get(name, 'string')}" for name in columns)


_ONLINE_FIELDS = (
    *(name for name in PURCHASE_FIELDS if name != "vendedor"),
    "es_regalo",
    "nota",
)
_FILE_ARCHIVE_SCHEMA = "file_path string, received_at timestamp_ntz, file_text string"

# Bronze columns read by the silver layer. Streaming reads require an explicit schema.
BRONZE_SCHEMAS = {
    "bronze_purchases": _build_ddl(BRONZE_PURCHASE_COLUMNS),
    "bronze_details": _build_ddl(DETAIL_FIELDS),
}

# Feed table schemas. Streaming reads require an explicit schema.
FEED_SCHEMAS = {
    "store_purchases": f"{_build_ddl(PURCHASE_FIELDS)}, received_at timestamp_ntz",
    "online_purchases": (
        f"{_build_ddl(_ONLINE_FIELDS, venta_id='bigint', estado='bigint', es_regalo='boolean')}, "
        "received_at timestamp_ntz"
    ),
    "purchase_details": f"{_build_ddl(DETAIL_FIELDS)}, file_path string, received_at timestamp_ntz",
    "purchase_changes": (
        "change_id bigint, change_type string, changed_at timestamp_ntz, tipo_compra string, "
        f"{_build_ddl(PURCHASE_FIELDS)}"
    ),
    "store_files": _FILE_ARCHIVE_SCHEMA,
    "online_files": _FILE_ARCHIVE_SCHEMA,
    "detail_files": _FILE_ARCHIVE_SCHEMA,
}
