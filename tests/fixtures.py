"""A small hand-written set of raw extracts with known answers.

The rows are made up for the tests. They cover a duplicate visible only after
normalisation, a null status, an unknown status, a request whose operator,
supplier and customer live in three different zones, a live request without a
duration, a customer returning only through a cancellation, a customer with no
requests, namesake suppliers tying for first place, and an all-empty line.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

CUSTOMERS = [
    ("CL0001", "Lazio", "2026-01-05"),
    ("CL0002", "Lazio", "2026-02-01"),
    ("CL0003", "Valle d'Aosta", "2026-01-20"),
    ("CL0004", "Veneto", "2026-03-01"),
]
SUPPLIERS = [
    ("FR0001", "Vivaio Alfa S.r.l.", "Piante da interno", "Lazio"),
    ("FR0002", "Agrochimica Beta S.p.A.", "Terriccio, fertilizzanti e prodotti fitosanitari", "Lazio"),
    ("FR0003", "Vivaio Alfa S.r.l.", "Piante da interno", "Valle d'Aosta"),
    ("FR0004", "Idroverde Gamma & Figli", "Sistemi di irrigazione", "Lazio"),
]
OPERATORS = [
    ("OP0001", "Lazio", "Plant coaching"),
    ("OP0002", "Valle d'Aosta", "Giardinieri a domicilio"),
    ("OP0003", "Veneto", "Plant coaching"),
]
REQUESTS = [
    ("RQ0001", "CL0001", "FR0001", "OP0001", "2026-01-10 08:15", "100.50", "60", "completata"),
    ("RQ0001", "CL0001", "FR0001", "OP0001", "2026-01-10 08:15", "100,50", "60", "COMPLETATA"),
    ("RQ0002", "CL0001", "FR0002", "OP0001", "2026-02-02 17:00", "0", None, "annullata"),
    ("RQ0003", "CL0002", "FR0002", "OP0001", "2026-02-02 17:45", "200,25", "90", " In Ritardo"),
    ("RQ0004", "CL0003", "FR0003", "OP0002", "2026-02-03 08:30", "99.75", "125", "completata"),
    ("RQ0005", "CL0003", "FR0004", "OP0003", "2026-02-03 21:59", "50", None, "completata"),
    ("RQ0006", "CL0002", "FR0001", "OP0001", "2026-02-04 09:00", "70", "30", "sospesa"),
    (None, None, None, None, None, None, None, None),
]
ZONES = [("Lazio", "centro"), ("Valle d'Aosta", "nord"), ("Veneto", "nord"), ("Molise", "sud")]
SETTINGS = [
    ("Plant coaching", 30, 75, ["Piante da interno", "Terriccio, fertilizzanti e prodotti fitosanitari"]),
    ("Giardinieri a domicilio", 60, 180, ["Piante da esterno / da giardino", "Attrezzature e materiali da giardinaggio"]),
]

REQUEST_SCHEMA = (
    "request_id string, customer_id string, supplier_id string, operator_id string, requested_at string, "
    "amount string, duration_min string, status string, received_at timestamp_ntz, source_file string"
)


def write_extracts(spark: SparkSession, folder: str, requests=None, customers=None, suppliers=None, operators=None) -> str:
    """Write the extracts as Parquet tables named like the real ones; returns the folder."""
    import datetime as dt

    reqs = requests if requests is not None else REQUESTS
    landed = [
        r + (dt.datetime(2026, 3, 1, 8, 0) + dt.timedelta(minutes=i), f"export_{i // 3:03d}.csv")
        for i, r in enumerate(reqs)
    ]
    tables = {
        "service_requests": spark.createDataFrame(landed, REQUEST_SCHEMA),
        "customer_records": spark.createDataFrame(customers or CUSTOMERS, "customer_id string, zone string, signup_date string"),
        "supplier_records": spark.createDataFrame(
            suppliers or SUPPLIERS, "supplier_id string, supplier_name string, supply_category string, zone string"
        ),
        "operator_records": spark.createDataFrame(operators or OPERATORS, "operator_id string, zone string, activity string"),
        "service_zones": spark.createDataFrame(ZONES, "zone string, area string"),
        "activity_settings": spark.createDataFrame(
            SETTINGS, "activity string, min_minutes int, max_minutes int, preferred_categories array<string>"
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
