"""History and enrichment of the development register, on records made up for the test."""

from __future__ import annotations

from datetime import date

from tessera.plans import enrichment, snapshots

ENTRY = "entry_id long, snapshot_date date, listing_ref string, name string, city string, district string, units string, status string, completion string, price_per_m2 string"


def test_a_listing_that_changes_leaves_and_returns(spark, scratch_dir):
    months = {"a": {1: "10", 2: "10", 3: "12", 5: "12", 6: "12"}, "b": {2: "7", 3: "7", 4: "7", 5: None, 6: None}}
    rows = [(m * 10 + (ref == "b"), date(2025, m, 1), ref, "N", "C", "Old-Town" if m % 2 else "old town", "5", "s", "q", price) for ref, own in months.items() for m, price in own.items()]
    rows.append((5, date(2025, 1, 1), "a", "N", "C", "d", "5", "s", "q", "99"))  # An earlier entry of the same snapshot.
    snapshots.register_history(spark.createDataFrame(rows, ENTRY), scratch_dir)
    got = {(r.listing_ref, r.valid_from.month, r.valid_to and r.valid_to.month, r.change, r.snapshots, r.price_per_m2) for r in spark.read.parquet(f"{scratch_dir}/periods").collect()}
    assert got == {
        ("a", 1, 3, "new", 2, "10"), ("a", 3, 4, "changed", 1, "12"), ("a", 5, None, "returned", 2, "12"),
        ("b", 2, 5, "new", 3, "7"), ("b", 5, None, "changed", 2, None),
    }
    changes = spark.read.parquet(f"{scratch_dir}/changes")
    assert changes.count() == 5 * 5
    assert {(r.snapshot_date.month, r.field, r.listings) for r in changes.filter("listings > 0").collect()} == {(3, "Price per m2", 1), (5, "Price per m2", 1)}


def test_gaps_are_filled_and_nothing_is_overwritten(spark, scratch_dir):
    schema = "record_id long, source string, ref_id string, developer string, name string, city string, district string, units string, status string, completion string, price_per_m2 string"
    rows = [
        (1, "internal", "I1", "D", "Green Hills", "Town", "x", None, "sold", " ", "100"),
        (2, "internal", "I2", "D", "Blue Lake", "Town", "x", "5", "sold", "2025-Q1", "100"),
        (3, "external", None, None, "green-hills", "Town", "y", "40", "open", "2026-Q1", "120"),
        (4, "external", None, None, "Quiet Corner", "Town", "y", "8", "open", None, "90"),
        (5, "external", None, None, "quiet corner", "Town", "y", "9", "open", None, "90"),
        (6, "external", None, None, "Green Hills", "Town", "y", "41", "open", "2026-Q1", "120"),
    ]
    result = enrichment.enrich_register(spark.createDataFrame(rows, schema), scratch_dir)
    got = {r.record_id: (r.change, r.filled, r.units, r.status, r.completion, r.price_per_m2) for r in result.register.collect()}
    assert got == {1: ("filled", 2, "40", "sold", "2026-Q1", "100"), 2: ("kept", 0, "5", "sold", "2025-Q1", "100"), 4: ("added", 0, "8", "open", None, "90")}
    log = spark.read.parquet(f"{scratch_dir}/change_log")
    assert {tuple(r) for r in log.collect()} == {(1, "units", "40", 3, "exact"), (1, "completion", "2026-Q1", 3, "exact")}
