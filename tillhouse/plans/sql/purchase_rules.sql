-- The silver purchase columns of the statement $input, and its own row as raw.
WITH typed AS (
    SELECT raw,
        {{whole_number: raw.venta_id}} AS venta_id,
        upper(trim(raw.factura, ' ')) AS factura,
        raw.tipo_compra AS tipo_compra,
        {{order_date: raw.fecha_orden}} AS fecha_orden,
        {{logistics_date: raw.fecha_entrega}} AS fecha_entrega,
        {{logistics_date: raw.fecha_envio}} AS fecha_envio,
        {{whole_number: raw.estado}} AS code,
        {{whole_number: string_split(raw.cliente_code, '-')[1]}} AS cliente_id,
        trim(string_split(raw.cliente_code, '-')[2], ' ') AS document
    FROM {{$input}} AS raw
), derived AS (
    SELECT *,
        {{padded_document: document}} AS num_documento,
        CASE WHEN code BETWEEN 1 AND 3 THEN CAST(DATE '2025-06-16' - fecha_orden AS INTEGER) END
            AS dias_abierto
    FROM typed
)
SELECT venta_id, factura, tipo_compra, fecha_orden, fecha_entrega, fecha_envio,
    {{status_label: code}} AS estado,
    cliente_id,
    {{document_type: num_documento}} AS tipo_documento,
    num_documento,
    concat_ws(' ', {{capitalised: raw.nombres}}, {{capitalised: raw.apellidos}}) AS nombre_cliente,
    upper(trim(raw.tipo_cliente, ' ')) AS tipo_cliente,
    trim(raw.vendedor, ' ') AS vendedor,
    trim(raw.departamento, ' ') AS departamento,
    trim(raw.metodo_pago, ' ') AS metodo_pago,
    dias_abierto,
    {{age_bucket: dias_abierto}} AS grupo_dias_abierto,
    raw
FROM derived
