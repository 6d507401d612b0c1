"""Landing a folder of CSV extracts with a header check per file."""

from __future__ import annotations

import os

from dimflow.sources.landing import land_csv_folder
from tests.rows import ts

HEADER = "cust_id,first_name,last_name,email,phone,address,city,state,country_code,postal_code,updated_at"


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_each_file_is_checked_on_its_own(spark, scratch):
    # Made-up customer lines for the test.
    land = f"{scratch}/landing"
    _write(land, "good.csv", HEADER + "\n"
           '1, Ana ,Ito,a@example.com,+1,"7, Elm Road",Lake,,aa,00000,2026-01-01\n'
           "\n  \n"
           "2,Bo,Ito,,+1,1 Oak,Lake,LS,BB,NW1 6XE,2026-01-02\n")
    _write(land, "swapped.csv", HEADER.replace("email,phone", "phone,email") + "\n"
           "3,Cy,Ito,+1,c@example.com,1 Elm,Lake,LS,AA,01234,2026-01-03\n")
    _write(land, "extra.csv", HEADER + ",note\n4,Di,Ito,d@example.com,+1,1 Elm,Lake,LS,AA,01234,2026-01-03,x\n")
    _write(land, "empty.csv", HEADER + "\n")
    landed, refused = land_csv_folder(spark, land, ts(2026, 1, 31, 2))
    assert landed.count() == 2, "blank lines land nothing"
    rows = {r.cust_id: r for r in landed.collect()}
    assert set(rows) == {"1", "2"}
    assert rows["1"].first_name == " Ana " and rows["1"].address == "7, Elm Road"
    assert rows["1"].state is None and rows["2"].email is None
    assert rows["1"].postal_code == "00000"
    assert {os.path.basename(r.file_name) for r in refused.collect()} == {"swapped.csv", "extra.csv"}
