SELECT DISTINCT factura, producto FROM {{lines}} WHERE factura <> '' AND producto <> ''
