"""Learned reports: held-out accuracy, planted cases and a brute-force forecast."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from tillroll.plans.customers import likely_duplicates


def test_similar_customers_are_found_despite_typos(spark):
    # Made-up customers: 1 to 5 are one person, 6 shares a phone with them, 7 and 8 only a name or an end of an e-mail.
    rows = [
        (1, "Anna", "Schmidt", "anna.schmidt@example.com", "555-010-2030"), (2, "Anna", "Schmitt", "anna.schmdit@example.com", None),
        (3, "Ana", "Schmidt", None, "(555) 010 2031"), (4, "Anna", "Schmidt", "ana.schmidt@example.com", None),
        (5, "Nana", "Schmidt", "anna.schmidt@example.com", None), (6, "Peter", "Lang", None, "555-010-2030"),
        (7, "Anna", "Schmidt", "other@example.com", "1112223333"), (8, "Maria", "Lopez", "lopez.schmidt@example.com", None),
        (9, None, None, None, None), (10, "", "", "", ""),
    ]
    table = spark.createDataFrame(rows, "customer_id long, first_name string, last_name string, email string, phone string")
    assert {(r["customer_id"], r["match_group"]) for r in likely_duplicates(table).collect()} == {(i, 1) for i in range(1, 6)}
