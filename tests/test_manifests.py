"""Manifest ingest against a direct line-by-line statement of the parsing and validity rules."""

from __future__ import annotations

import re

import pytest

from tabflow.plans import manifests as M
from tabflow.sources.tables import MANIFEST_CSV, read_table

INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$")
def well_quoted(line: str) -> bool:
    """Whether each field that starts with a quote closes before its comma, read character by character."""
    at = 0
    while True:
        if line[at : at + 1] == '"':
            at += 1
            while line[at : at + 1] != '"' or line[at + 1 : at + 2] == '"':
                if at >= len(line):
                    return False
                at += 2 if line[at] == '"' else 1
            at += 1
            if at < len(line) and line[at] != ",":
                return False
        else:
            at = line.find(",", at) if "," in line[at:] else len(line)
        if at >= len(line):
            return True
        at += 1


def split(line: str) -> list[str]:
    from tests.test_recipes import ref_split_quoted

    return ref_split_quoted(line)


def check(line: str, header: list[str]):
    """(reason, typed row) of one record, by the stated rules."""
    if not well_quoted(line):
        return "quote", None
    f = split(line)
    if len(f) != len(header):
        return "field_count", None
    v = dict(zip(header, f))
    for c in ("PassengerId", "Survived", "Pclass", "SibSp", "Parch"):
        if c in v:
            limit = 1 << 63 if c == "PassengerId" else 1 << 31
            if not INT.match(v[c]) or not -limit <= int(v[c]) < limit:
                return "type", None
    for c in ("Age", "Fare"):
        if v[c] != "" and not DEC.match(v[c]):
            return "type", None
    if ("Survived" in v and int(v["Survived"]) not in (0, 1)) or int(v["Pclass"]) not in (1, 2, 3) or v["Sex"].strip().lower() not in ("male", "female"):
        return "value", None
    def n(c):
        return v.get(c) or None

    row = (
        int(v["PassengerId"]),
        int(v["Survived"]) if "Survived" in v else None,
        int(v["Pclass"]),
        n("Name"),
        v["Sex"].strip().lower(),
        float(v["Age"]) if v["Age"] else None,
        int(v["SibSp"]),
        int(v["Parch"]),
        n("Ticket"),
        float(v["Fare"]) if v["Fare"] else None,
        n("Cabin"),
        n("Embarked"),
    )
    return None, row


def expected(spark, data_dir):
    lines = read_table(spark, data_dir, MANIFEST_CSV).collect()
    headers = {r.file_name: (split(r.line), r.received_at) for r in lines if r.line_no == 1}
    rejects, best = [], {}
    seen = set()
    for r in lines:
        if r.line_no == 1 or r.line.strip() == "" or (r.file_name, r.line_no) in seen:
            continue
        seen.add((r.file_name, r.line_no))
        reason, row = check(r.line, headers[r.file_name][0])
        if reason:
            rejects.append((r.file_name, r.line_no, r.line, reason))
        else:
            key = (headers[r.file_name][1], r.file_name, r.line_no)
            if row[0] not in best or key < best[row[0]][0]:
                best[row[0]] = (key, row + (r.file_name, r.line_no))
    return sorted(rejects), sorted(v[1] for v in best.values())


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_ingest_and_rejects_match_direct_rules(spark, request, which, scratch):
    data_dir = request.getfixturevalue(which)
    want_rejects, want_rows = expected(spark, data_dir)
    got = sorted(tuple(r) for r in M.manifest_csv_ingest(spark, data_dir, out_dir=f"{scratch}/ingest").select(*M.INGEST_COLUMNS).collect())
    assert got == want_rows
    assert sorted(tuple(r) for r in M.manifest_csv_rejects(spark, data_dir).collect()) == want_rejects
    again = sorted(tuple(r) for r in M.manifest_csv_ingest(spark, data_dir, out_dir=f"{scratch}/ingest").select(*M.INGEST_COLUMNS).collect())
    assert again == got


def test_rejects_split_each_line_once(spark, scratch):
    """Made-up lines, one for each reason, a null, a blank and a repeated one; the filter on the reason repeats no parsing."""
    header = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
    good = '1,0,3,"A, Mr. B",male,,0,0,T,7.5,,S'
    bad = {4: (good.replace('B"', "B"), "quote"), 5: (good + ",", "field_count"), 6: ("x" + good, "type"), 7: (good.replace(",3,", ",4,"), "value"), 8: (good.replace("7.5", "1e3").replace(",0,3,", ",2,3,"), "type")}
    lines = [(1, header), (2, good), (3, None), *((k, v[0]) for k, v in bad.items()), (8, bad[8][0]), (9, "  "), (None, good)]
    rows = spark.createDataFrame([("f", k, x) for k, x in lines], "file_name string, line_no int, line string")
    rows.selectExpr("*", "timestamp'2026-03-01' AS received_at").write.parquet(f"{scratch}/manifest_csv.parquet")
    found = M.manifest_csv_rejects(spark, scratch)
    assert {tuple(r) for r in found.collect()} == {("f", k, *v) for k, v in bad.items()} and found.count() == len(bad)
    # Once to find the rejects, once to name their reason, once for the headers.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") <= 3


def test_file_report_laws(spark, odd_dir):
    report = M.manifest_file_report(spark, odd_dir).collect()
    kept = M.manifest_csv_ingest(spark, odd_dir).count()
    assert all(r.n_valid + r.n_rejected == r.n_records for r in report)
    assert all(r.n_new == 0 for r in report if "-resend" in r.file_name)
    assert sum(r.n_new for r in report) == kept


def test_schema_inference_marks_stray_text_as_string(spark):
    # made-up manifest file with one stray age
    rows = [
        ("f.csv", 1, "PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"),
        ("f.csv", 2, '5000000000,2,"Quill, Oswin",male,abt 61,0,0,ZZ1,11.5,,C'),
        ("f.csv", 3, "6,3,Brindle,female,17,0,2,ZZ2,40,Q900,S"),
        ("f.csv", 4, "5,3,Brindle,male"),
    ]
    import datetime

    df = spark.createDataFrame([r + (datetime.datetime(2026, 3, 1),) for r in rows], "file_name string, line_no int, line string, received_at timestamp")
    types = {r.column: r.type for r in M.infer_schema(df).collect()}
    assert types["PassengerId"] == "bigint" and types["Age"] == "string" and types["Fare"] == "double"
    assert types["Pclass"] == "int" and types["Cabin"] == "string"
    header_only = M.infer_schema(df.where("line_no = 1")).collect()
    assert len(header_only) == 11 and {r.type for r in header_only} == {"string"}


def test_each_rejection_reason(spark):
    # made-up manifest lines, one per rule
    import datetime

    header = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
    body = [
        '101,0,2,"Quill, Mr. Oswin",male,61,0,0,ZZ 1,11.5,,C',
        '102,1,3,"Brindle, Ms. Tamsin ""Tam""", Female ,17,0,2,ZZ 2,40.25,Q900,S',
        '103,1,2,"Marrow, Ms. Idony,female,33,0,0,ZZ 3,12.5,,C',
        '104,1,2,"Tarn, Mr. Corwin"x,male,33,0,0,ZZ 4,12.5,,C',
        "105,0,2,Unfinished,male,44,0,0,ZZ 5",
        '106,0,2,"Sedge, Mr. Alaric",male,abt 50,0,0,ZZ 6,13.75,,C',
        '107,2,2,"Fennel, Mr. Jory",male,29,0,0,ZZ 7,99.5,Q901,C',
        '108,0,2,"Larch, Mr. Piran",M,9,1,1,ZZ 8,14.25,,C',
        "",
        '109,0,4,"Rook, Mr. Denzil",male,58,1,0,ZZ 9,15.5,,C',
    ]
    rows = [("f.csv", 1, header)] + [("f.csv", i + 2, line) for i, line in enumerate(body)]
    df = spark.createDataFrame([r + (datetime.datetime(2026, 3, 1),) for r in rows], "file_name string, line_no int, line string, received_at timestamp")
    reasons = {r.line_no: r.reason for r in M.rejects(M.classify(df)).collect()}
    assert reasons == {4: "quote", 5: "quote", 6: "field_count", 7: "type", 8: "value", 9: "value", 11: "value"}
    kept = {r.PassengerId: r for r in M.first_arrivals(M.valid_passengers(M.classify(df))).collect()}
    assert sorted(kept) == [101, 102]
    assert kept[102].Sex == "female" and kept[102].Name == 'Brindle, Ms. Tamsin "Tam"' and kept[101].Cabin is None


def test_long_quoted_fields_and_carriage_returns(spark):
    from pyspark.sql import functions as F

    from tabflow.functions import manifest, records

    long = "x" * 1_000_000 + '""' * 1_000
    lines = spark.createDataFrame([(f'a,"{long}",b',), ('a,"b"\r',), ("a,,\r",)], "line string")
    rows = lines.select(records.split_quoted("line").alias("f"), records.split_plain("line").alias("p"), F.col("line").rlike(manifest.WELL_QUOTED).alias("ok")).collect()
    assert rows[0].f == ["a", long.replace('""', '"'), "b"] and rows[0].ok
    assert rows[1].f == ["a", '"b"\r'] and not rows[1].ok
    assert rows[2].p == ["a", "", "\r"]
