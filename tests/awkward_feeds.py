"""Small edge-case feed tables: ties, duplicates, hot keys, nulls and bad values in every field.

All names, documents and corrupted values are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

from tillhouse.functions.file_text import BYTE_ORDER_MARK

STORE_HEADER = (
    "VentaID;Factura;Fecha Orden;Fecha Entrega;Fecha Envio;Estado;Cliente Code;Tipo Cliente;"
    "Nombres;Apellidos;Vendedor;Departamento;Metodo Pago"
)
DETAIL_HEADER = "Detalle ID|Factura|Oferta ID|Categoria|Subcategoria|Producto|Unidades|Precio Unitario"
STORE_LINE = (
    "1;F1-1;2025-06-10;12/06/2025;11-06-25;2;7-123;minorista;ana;paz;Luis;Lima;Efectivo"
)
DETAIL_LINE = "1|F1-1||Hogar|Cocina|Olla A1|2|10.50"

_INVOICES = [f"F{series}-{number}" for series in (1, 2) for number in range(1, 120, 2)]
_EDGE_CASE_INVOICES = [
    None,
    "",
    "  ",
    " f1-1 ",
    "F1-001",
    "\tF1-3",
    "F1-",
    "F3-999999999999999999",
    "F3-0",
]
_INTEGERS = [
    None,
    "",
    "n/a",
    " 2 ",
    "3.9",
    "-1",
    "0",
    "007",
    ".5",
    "1e3",
    "2147483647",
    "2147483648",
]
_VALID_PRICES = ["10.50", "10.5", "12.345", "9.99"]
_PRICES = [
    None,
    "",
    "19,90",
    "$5",
    "0.00",
    "-2.5",
    "1e3",
    "NaN",
    "Infinity",
    "2.675",
    "1.005",
    "1e15",
    "1e300",
    "0.004",
    " 7.5\t",
]
_PRODUCTS = [f"Olla A{number}" for number in range(12)]
_EDGE_CASE_PRODUCTS = [
    None,
    "",
    " ",
    " Olla A1 ",
    "OLLA A1",
    "Ñandú 🎁",
    "Olla A1 " + "y tapa " * 400,
]
_SURNAMES = [
    "Núñez Paredes",
    "NUÑEZ PAREDES ",
    "Núñez Parede",
    "Nunez  Paredez",
    "O'brien-paz",
]
_CUSTOMER_CODES = [
    None,
    "",
    "7",
    "7-",
    "x-1",
    "-5",
    " 8 - 123 -z",
    "9-10123456789",
    "10-20123456789",
    "11-30123456789",
    "12-ABCDEFGH",
    "1-0",
    "1-0",
    "1-0",
]
_DAYS = [
    date(2023, 12, 30),
    date(2024, 1, 1),
    date(2024, 3, 5),
    date(2025, 1, 31),
    date(2025, 6, 8),
]
_EDGE_CASE_FULFILLMENT_DATES = [
    None,
    None,
    None,
    "",
    "31/02/2025",
    "2025-06-01",
    "05-06-98",
    "1/6/2025",
]
_TIMESTAMPS = [
    datetime(2024, 12, 31, 18),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 5, 18),
]

# Invoice keys formatted differently on each side of the join, and line items with repairable values.
_MALFORMED_PURCHASES = [
    {"factura": invoice} for invoice in ("F7-1\xa0", "F72", "F7-11")
]
_MALFORMED_LINES = [
    {"factura": "F7-1", "unidades": "2 und", "precio_unitario": "S/. 4.50"},
    {"factura": "F7-2", "unidades": "-1 UNIDAD", "precio_unitario": "1,000"},
    {"factura": "F71-1", "unidades": "1", "precio_unitario": "1,5"},
]


class _FeedGenerator(random.Random):
    def mostly(self, default, edge_cases: list):
        return self.choice(edge_cases) if self.random() < 0.2 else default

    def invoice(self) -> str | None:
        return self.mostly(
            "F0-0" if self.random() < 0.1 else self.choice(_INVOICES),
            _EDGE_CASE_INVOICES,
        )

    def moment(self) -> datetime:
        return self.choice(_TIMESTAMPS) + timedelta(
            days=self.choice([0, 0, 1, 7, 8, 14, 15, 40])
        )

    def later_date(self, order_date: date) -> str | None:
        fulfillment_date = order_date + timedelta(self.randint(-1, 12))
        formatted_date = fulfillment_date.strftime(
            self.choice(["%d/%m/%Y", " %d-%m-%y "])
        )
        return self.mostly(formatted_date, _EDGE_CASE_FULFILLMENT_DATES)

    def customer_code(self, customer_id: int) -> str:
        """Generate a customer code, occasionally using the next customer's document number."""
        return f"{customer_id}-{customer_id + self.choice([0] * 9 + [1])}"

    def line_invoice(self) -> str | None:
        invoice = "F0-0" if self.random() < 0.35 else self.invoice()
        return self.mostly(invoice, ["F9-1", "F9-2", "F2-1"])

    def changed_invoice(self) -> str | None:
        return self.mostly(self.choice(_INVOICES[:40]), [*_EDGE_CASE_INVOICES, "F9-1"])

    def file_path(self) -> str:
        return f"detalles/{self.choice('ab')}/{self.choice(['Norte', 'Sur', 'Año Uno'])}.csv"

    def purchase(self) -> dict:
        order_date = self.choice(_DAYS) + timedelta(
            self.choice([0, 0, 1, 2, 7, 14, 21, 28, 35])
        )
        edge_case_dates = [
            None,
            "",
            "2025-02-31",
            "2025-6-1",
            f" {order_date}",
            "1900-01-01",
        ]
        customer_id = self.randint(20, 60)
        return {
            "venta_id": self.mostly(str(self.randint(1, 2)), _INTEGERS),
            "factura": self.invoice(),
            "fecha_orden": self.mostly(str(order_date), edge_case_dates),
            "fecha_entrega": self.later_date(order_date),
            "fecha_envio": self.later_date(order_date),
            "estado": self.mostly(self.choice("1233455555"), _INTEGERS),
            "cliente_code": self.mostly(
                self.customer_code(customer_id), _CUSTOMER_CODES
            ),
            "tipo_cliente": self.mostly(
                "Minorista", [None, "", " mayorista", "MINORISTA"]
            ),
            "nombres": self.mostly("ana maría", [None, "", " ", "ANA-LUCÍA "]),
            "apellidos": self.mostly(self.choice(_SURNAMES), [None, ""]),
            "vendedor": self.mostly(
                self.choice(["Luis", "Eva"]), [None, "", " Luis ", "Luis\t"]
            ),
            "departamento": self.mostly("Lima", [None, "", "LIMA", " Cusco"]),
            "metodo_pago": self.mostly("Efectivo", [None, "", "Tarjeta ", "Tarjeta "]),
            "received_at": self.moment(),
        }

    def online_purchase(self) -> dict:
        return {
            **self.purchase(),
            "venta_id": self.choice([1, 2, -3, None, 9_000_000_000]),
            "estado": self.choice([1, 2, 3, 4, 5, 5, 5, 0, None]),
            "es_regalo": self.choice([True, False, None]),
            "nota": self.choice([None, "", 'dos\n"líneas"']),
        }

    def line(self) -> dict:
        return {
            "detalle_id": self.mostly(str(self.randint(1, 6)), _INTEGERS),
            "factura": self.line_invoice(),
            "oferta_id": self.choice([None] * 8 + ["1", "2.0", "N/A"]),
            "categoria": self.mostly(
                self.choice(["Hogar", "Moda"]), [None, "", " Hogar", "HOGAR"]
            ),
            "subcategoria": self.mostly("Cocina", [None, "", "Baño "]),
            "producto": self.mostly(self.choice(_PRODUCTS), _EDGE_CASE_PRODUCTS),
            "unidades": self.mostly(self.choice("123"), _INTEGERS),
            "precio_unitario": self.mostly(self.choice(_VALID_PRICES), _PRICES),
            "file_path": self.file_path(),
            "received_at": self.moment(),
        }

    def change(self, change_id: int) -> dict:
        return {
            **self.purchase(),
            "factura": "F0-0" if change_id % 3 == 0 else self.changed_invoice(),
            "change_id": change_id + self.choice([0, 2**33]),
            "change_type": self.choice("IUUUUDDd"),
            "changed_at": self.moment()
            + timedelta(seconds=self.choice([0, 0, 59, 61])),
            "tipo_compra": self.choice(["Presencial", "Online", None]),
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, len(rows) // 10) + rows[:1] * 20
        self.shuffle(rows)
        return rows


def _join_lines(*lines: str, end: str = "\n") -> str:
    return end.join(lines) + end


def csv_texts(header: str, line: str, separator: str) -> list[str]:
    """Build CSV file contents covering valid, malformed, empty and schema drift cases."""
    column_names = header.split(separator)
    fields = line.split(separator)
    quoted_line = separator.join(
        f'"{field}"' for field in [f"a{separator}b", "", *fields[2:]]
    )
    swapped_column_lines = [
        separator.join([*row[:-2], row[-1], row[-2]]) for row in (column_names, fields)
    ]
    short_line = separator.join(fields[:2])
    long_line = line + separator * 2
    lf_text = _join_lines(
        header, line, line, " \t", "", short_line, long_line, quoted_line
    )
    crlf_text = _join_lines(
        "", header.upper(), line, "", f" {line} ", separator * 3, header, end="\r\n"
    )
    return [
        lf_text,
        lf_text,
        BYTE_ORDER_MARK + crlf_text,
        _join_lines(separator.join(f'"{name}"' for name in column_names)) + line,
        _join_lines(*swapped_column_lines),
        _join_lines(header + separator + "Nro. Caja", line + separator + "4", line),
        _join_lines(header + separator + "FACTURA", line + separator + "F2-1"),
        _join_lines(separator.join(column_names[1:]), separator.join(fields[1:])),
        _join_lines(separator.join(column_names[2:]), separator.join(fields[2:])),
        _join_lines(
            header.replace("Categoria", "Categoría").replace("Metodo", "Método"), line
        ),
        _join_lines(header.replace(separator, ","), line.replace(separator, ",")),
        _join_lines(header),
        "",
        BYTE_ORDER_MARK + " \r\n\n",
    ]


def json_texts() -> list[str]:
    """Build online feed JSON documents covering valid, malformed, empty and schema drift cases."""
    order = {
        "VentaID": 2,
        "Factura": " f1-1",
        "FechaOrden": "2025-06-14",
        "Estado": 1,
        "Nombres": 'é "1" \\',
    }
    nested_order = {
        **order,
        "Estado": "5",
        "Apellidos": "",
        "Nombres": None,
        "Cupones": [1],
        "Recojo": {"Piso": 2},
    }
    drifted_order = {
        "VentaId": 3.5,
        "factura": "F1-1",
        "Fecha_Envio": "01/06/2025",
        "EsRegalo": True,
    }
    valid_json = json.dumps([order, nested_order, {}, order], indent=2)
    return [
        valid_json,
        valid_json,
        BYTE_ORDER_MARK + json.dumps(order, ensure_ascii=False),
        json.dumps([drifted_order]),
        json.dumps([order, {"fechaOrden": "2025-01-01"}]),
        "[]",
        valid_json[:-20],
        valid_json + " x",
        json.dumps(order) + "\n" + json.dumps(order),
        json.dumps([order, 1]),
        json.dumps([order, None]),
        json.dumps([[order]]),
        '"text"',
        " \n",
    ]


def make_archive_rows(texts: list[str], file_name: str) -> list[dict]:
    """Build one archive row per text, with ``received_at`` descending by path and tied in pairs."""
    return [
        {
            "file_path": f"lote {index:02d}+/{file_name}",
            "received_at": datetime(2025, 1, 20) - timedelta(index // 2),
            "file_text": text,
        }
        for index, text in enumerate(texts)
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate the seven feed tables deterministically from a fixed seed."""
    generator = _FeedGenerator(7)
    detail_texts = csv_texts(DETAIL_HEADER, DETAIL_LINE, "|")
    store_rows = generator.with_repeats([generator.purchase() for _ in range(160)])
    online_rows = generator.with_repeats(
        [generator.online_purchase() for _ in range(100)]
    )
    detail_rows = generator.with_repeats([generator.line() for _ in range(1200)])
    return {
        "store_purchases": store_rows + _MALFORMED_PURCHASES,
        "online_purchases": online_rows,
        "purchase_details": detail_rows + _MALFORMED_LINES,
        "purchase_changes": generator.with_repeats(
            [generator.change(change_id) for change_id in range(200)]
        ),
        "store_files": make_archive_rows(
            csv_texts(STORE_HEADER, STORE_LINE, ";"), "Presencial.csv"
        ),
        "online_files": make_archive_rows(json_texts(), "Online.json"),
        "detail_files": make_archive_rows(
            detail_texts + detail_texts[:3], "Año Uno.csv"
        ),
    }
