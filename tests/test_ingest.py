"""Link extraction and selection, landed files, landing and job requests."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re
import zipfile
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of
from triplake.operators import links as lk
from triplake.plans import ingest as ig
from triplake.plans.context import Sources


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            for name, value in attrs:
                if name == "href":
                    self.hrefs.append(value if value is not None else "")
                    break


def parse_hrefs(html: str) -> list[str]:
    p = _Anchors()
    p.feed(html)
    p.close()
    return p.hrefs


def brute_links(folder: str) -> list[tuple]:
    pages = pq.read_table(os.path.join(folder, "listing_pages.parquet")).to_pylist()
    return [(p["page_id"], i, h) for p in pages for i, h in enumerate(parse_hrefs(p["html"]))]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_extract_links_equals_an_html_parser(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(rows_of(ig.run_extract_links(spark, path)), brute_links(path))


def test_extract_links_handles_markup_variants(spark):
    # Made-up page covering quoting, case, entities, comments and scripts.
    page = (
        '<html><A HREF="https://h/a_2024-01.parquet">x</A>'
        "<a href='https://h/b?x=1&amp;y=2'>y</a>"
        "<a href=https://h/c.parquet>z</a>"
        "<a title='no link'>n</a>"
        '<!-- <a href="https://h/commented">c</a> -->'
        '<script>var s = \'<a href="https://h/scripted">s</a>\';</script>'
        '<a class="k" href="https://h/d.parquet " data-x=">">d</a>'
        '<a href="https://h/&#47;e">e</a></html>'
    )
    pages = spark.createDataFrame([(7, page)], "page_id bigint, html string")
    got = rows_of(lk.extract_links(pages))
    assert got == [
        (7, 0, "https://h/a_2024-01.parquet"),
        (7, 1, "https://h/b?x=1&y=2"),
        (7, 2, "https://h/c.parquet"),
        (7, 3, "https://h/d.parquet "),
        (7, 4, "https://h//e"),
    ]
    assert [h for _, _, h in got] == parse_hrefs(page)


def _select(hrefs, trip_type, year, month=None):
    pattern = re.compile(
        rf"^.+{re.escape(trip_type)}_{re.escape(year)}-{re.escape(month) if month else r'[0-9]{2}'}\.parquet\s?$"
    )
    return [h.strip() for h in hrefs if pattern.match(h)]


def test_select_period_links_edge_cases(spark):
    hrefs = [
        "https://h/fhv_tripdata_2019-03.parquet",
        "https://h/fhv_tripdata_2019-04.parquet ",
        "https://h/fhv_tripdata_2019-05.parquet  ",
        "https://h/fhv_tripdata_2019-06.parquet ",
        "https://h/fhv_tripdata_2019-07.parquet?download=1",
        "https://h/fhv_tripdata_2019-08.PARQUET",
        "https://h/fhvhv_tripdata_2019-09.parquet",
        "fhv_tripdata_2019-10.parquet",
        "https://h/fhv_tripdata_2020-01.parquet",
    ]
    links = spark.createDataFrame([(1, i, h) for i, h in enumerate(hrefs)], "page_id bigint, pos int, href string")
    got = [r.url for r in lk.select_period_links(links, "fhv_tripdata", "2019").orderBy("pos").collect()]
    assert got == [
        "https://h/fhv_tripdata_2019-03.parquet",
        "https://h/fhv_tripdata_2019-04.parquet",
        "https://h/fhv_tripdata_2019-06.parquet",
    ]
    assert got == _select(hrefs, "fhv_tripdata", "2019")
    assert lk.select_period_links(links, "fhv_tripdata", "2019", "3").count() == 0
    # fhvhv never matches a request for fhv, and vice versa
    assert lk.select_period_links(links, "fhvhv_tripdata", "2019").count() == 1


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_select_filter_keys_and_first_against_python(spark, request, folder):
    path = request.getfixturevalue(folder)
    links = brute_links(path)
    pat = re.compile(r"^.+fhv_tripdata_2019-\d{2}\.parquet\s?$")
    expected = [(p, i, h.strip()) for p, i, h in links if pat.match(h)]
    assert_same_rows(rows_of(ig.run_select_period_links(spark, path)), expected)
    expected_f = [(p, i, h) for p, i, h in links if h.endswith(".parquet") and "yellow" in h]
    assert_same_rows(rows_of(ig.run_filter_links(spark, path)), expected_f)
    pat_y = re.compile(r"^.+yellow_tripdata_2024-\d{2}\.parquet\s?$")
    keys = []
    for p, i, h in links:
        if pat_y.match(h):
            url = h.strip()
            name = url.rsplit("/", 1)[-1]
            period = name.rsplit("_", 1)[-1]
            keys.append((p, i, url, name, period, "yellow_tripdata/" + period))
    assert_same_rows(rows_of(ig.run_landing_keys(spark, path)), keys)
    pat_g = re.compile(r"^.+green_tripdata_2023-\d{2}\.parquet\s?$")
    first = {}
    for p, i, h in sorted(links):
        if pat_g.match(h) and p not in first:
            first[p] = h.strip()
    assert_same_rows(rows_of(ig.run_first_link(spark, path)), list(first.items()))


def test_ingest_manifest_takes_latest_page_and_last_anchor(spark, sf001):
    pages = pq.read_table(os.path.join(sf001, "listing_pages.parquet")).to_pylist()
    pat = re.compile(r"^.+yellow_tripdata_2024-\d{2}\.parquet\s?$")
    best = {}
    for p in pages:
        for i, h in enumerate(parse_hrefs(p["html"])):
            if pat.match(h):
                url = h.strip()
                key = "yellow_tripdata/" + url.rsplit("/", 1)[-1].rsplit("_", 1)[-1]
                rank = (p["fetched_at"], p["page_id"], i)
                if key not in best or rank > best[key][0]:
                    best[key] = (rank, url, p["page_id"])
    expected = [(k, v[1], v[2]) for k, v in best.items()]
    listed = Sources(spark, sf001).table("listing_pages")
    assert_same_rows(rows_of(ig.trip_file_manifest(listed, "yellow_tripdata", "2024")), expected)
    assert ig.trip_file_manifest(listed, "yellow_tripdata", "1800").count() == 0


def test_land_files_copies_bytes_and_resume_skips_landed(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    payload = {}
    rows = []
    for m in ("01", "02", "03"):
        data = os.urandom(1000) + m.encode()
        (src / f"yellow_tripdata_2024-{m}.parquet").write_bytes(data)
        payload[f"yellow_tripdata/2024-{m}.parquet"] = data
    html = "".join(f'<a href="file://{src}/yellow_tripdata_2024-{m}.parquet">{m}</a>' for m in ("01", "02"))
    pages = spark.createDataFrame(
        [(1, html, dt.datetime(2024, 5, 1))], "page_id bigint, html string, fetched_at timestamp_ntz"
    )
    root = str(tmp_path / "landing")
    manifest = ig.ingest_trip_files(spark, pages, "yellow_tripdata", "2024", None, root)
    assert manifest.count() == 2
    for key in ("yellow_tripdata/2024-01.parquet", "yellow_tripdata/2024-02.parquet"):
        assert (tmp_path / "landing" / key).read_bytes() == payload[key]
    # a rerun overwrites rather than duplicating
    ig.ingest_trip_files(spark, pages, "yellow_tripdata", "2024", None, root)
    assert sorted(os.listdir(tmp_path / "landing" / "yellow_tripdata")) == ["2024-01.parquet", "2024-02.parquet"]
    done = {r.key for r in ig.landed_keys(spark, root).collect()}
    assert done == {"yellow_tripdata/2024-01.parquet", "yellow_tripdata/2024-02.parquet"}
    bad = spark.createDataFrame(
        [(2, f'<a href="file://{src}/missing_yellow_tripdata_2024-09.parquet">x</a>', dt.datetime(2024, 6, 1))],
        "page_id bigint, html string, fetched_at timestamp_ntz",
    )
    with pytest.raises(Exception):
        ig.ingest_trip_files(spark, bad, "yellow_tripdata", "2024", None, root)


def test_catch_up_lands_only_what_the_lake_lacks(spark, tmp_path):
    names = ["yellow_tripdata_2024-01", "green_tripdata_2019-12", "fhvhv_tripdata_2024-02", "fhv_tripdata_2024-03"]
    links = [f"file://{tmp_path}/{n}.parquet" for n in names]
    # Made-up page: upper-case tags, a character reference, a repeated link, one in a comment.
    html = f"""<A HREF='{links[0]}'>x</A> <a href="{links[1].replace("/", "&#47;")} ">x</a><a href={links[2]}>x</a>
      <a href="{links[2]}">x</a><a href="{links[3]}">x</a><!-- <a href="file:///yellow_tripdata_2020-01.parquet">x</a> -->"""
    pages = spark.createDataFrame([(1, html, dt.datetime(2024, 5, 1))], "page_id long, html string, fetched_at timestamp_ntz")
    held = spark.createDataFrame([("fhv_tripdata_2024-03.parquet",)], "source_file string")
    for name in names[:2]:
        (tmp_path / f"{name}.parquet").write_bytes(name.encode() * 1000)
    root = str(tmp_path / "landing")
    with pytest.raises(Exception, match="fhvhv_tripdata_2024-02"):
        ig.catch_up_ingestion(spark, pages, held, root)
    landed = {r.key for r in ig.landed_keys(spark, root).collect()}
    (tmp_path / f"{names[2]}.parquet").write_bytes(b"late")
    rest = {r.key: r for r in ig.catch_up_ingestion(spark, pages, held, root).collect()}
    wanted = {"yellow_tripdata/2024-01.parquet", "green_tripdata/2019-12.parquet", "fhvhv_tripdata/2024-02.parquet"}
    # files still under way when the run failed may have landed since
    assert set(rest) <= wanted - landed and rest["fhvhv_tripdata/2024-02.parquet"].url == links[2]
    assert {r.key for r in ig.landed_keys(spark, root).collect()} == wanted
    assert (tmp_path / "landing/green_tripdata/2019-12.parquet").read_bytes() == names[1].encode() * 1000
    assert ig.catch_up_ingestion(spark, pages, held, root).count() == 0


def test_landing_is_spread_over_tasks(spark, tmp_path):
    rows = [(f"k/{i}", f"file://{tmp_path}/source") for i in range(12)]
    (tmp_path / "source").write_bytes(os.urandom(100))
    receipts = ig.land_files(spark.createDataFrame(rows, "key string, url string"), str(tmp_path / "landing"))
    assert receipts.select(F.spark_partition_id().alias("p")).distinct().count() > 4


def _csv_rows(content: bytes) -> list[dict]:
    text = content.decode("utf-8").lstrip("﻿")
    reader = csv.reader(io.StringIO(text, newline=""))
    header = [h.lower() for h in next(reader)]
    out = []
    for rec in reader:
        if not rec:
            continue
        d = dict(zip(header, rec))
        out.append(d)
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_zone_lookup_csv_matches_python_csv(spark, request, folder):
    path = request.getfixturevalue(folder)
    files = pq.read_table(os.path.join(path, "landed_files.parquet")).to_pylist()
    expected = []
    for f in files:
        if f["file_name"].endswith(".csv"):
            for d in _csv_rows(f["content"]):
                def val(k):
                    v = d.get(k)
                    return None if v == "" else v
                loc = val("locationid")
                expected.append((f["file_id"], int(loc) if loc is not None else None, val("borough"), val("zone"), val("service_zone")))
    got = rows_of(ig.run_zone_lookup_csv(spark, path))
    assert_same_rows(got, expected)


def _zip_members(content: bytes):
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        return [(i.filename, z.read(i)) for i in z.infolist() if not i.is_dir()]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_explode_archives_matches_zipfile(spark, request, folder):
    path = request.getfixturevalue(folder)
    files = pq.read_table(os.path.join(path, "landed_files.parquet")).to_pylist()
    expected, bad = [], []
    for f in files:
        if f["file_name"].lower().endswith(".zip"):
            try:
                for name, data in _zip_members(f["content"]):
                    safe = not name.startswith("/") and ".." not in name.split("/")
                    expected.append((f["file_id"], name, "shapefiles/" + name, data, safe))
            except zipfile.BadZipFile:
                bad.append(f["file_id"])
    assert_same_rows(rows_of(ig.run_explode_archives(spark, path)), expected)
    assert sorted(r.file_id for r in ig.bad_archives(spark, path).collect()) == sorted(bad)


def test_ingest_geo_lands_lookup_and_members_inside_root(spark, sf001, tmp_path):
    landed = ig.Sources(spark, sf001).table("landed_files")
    root = str(tmp_path / "geo")
    ig.ensure_checkpoint_dir(spark)
    got = {r.key: (r.source_file_id, r.n_bytes) for r in ig.ingest_geo_files(spark, landed, root).collect()}
    files = {f["file_name"]: f for f in pq.read_table(os.path.join(sf001, "landed_files.parquet")).to_pylist()}
    lookup = files["taxi_zone_lookup.csv"]
    assert got["taxi_zone_lookup/taxi_zone_lookup.csv"] == (lookup["file_id"], len(lookup["content"]))
    members = _zip_members(files["taxi_zones.zip"]["content"])
    for name, data in members:
        assert got["shapefiles/" + name] == (files["taxi_zones.zip"]["file_id"], len(data))
    assert len(got) == 1 + len(members)
    written = [os.path.join(d, f) for d, _, fs in os.walk(root) for f in fs]
    assert all(os.path.realpath(w).startswith(os.path.realpath(root)) for w in written)
    assert (tmp_path / "geo" / "taxi_zone_lookup" / "taxi_zone_lookup.csv").read_bytes() == lookup["content"]
    with pytest.raises(ValueError):
        ig.ingest_geo_files(spark, landed, str(tmp_path / "geo2"), archive_name="taxi_zones_broken.zip")


def test_land_objects_latest_wins_and_bytes_equal(spark, sf001, tmp_path):
    ig.ensure_checkpoint_dir(spark)
    landed = ig.Sources(spark, sf001).table("landed_files")
    root = str(tmp_path / "raw")
    got = rows_of(ig.land_objects(spark, landed, root))
    files = pq.read_table(os.path.join(sf001, "landed_files.parquet")).to_pylist()
    best = {}
    for f in files:
        n = f["file_name"]
        key = ("taxi_zone_lookup/" if n.endswith(".csv") else "archives/" if n.endswith(".zip") else "docs/") + n
        if key not in best or (f["fetched_at"], f["file_id"]) > (best[key]["fetched_at"], best[key]["file_id"]):
            best[key] = f
    assert_same_rows(got, [(k, f["file_id"], len(f["content"])) for k, f in best.items()])
    for k, f in best.items():
        assert (tmp_path / "raw" / k).read_bytes() == f["content"]


def test_zone_lookup_changes_against_python(spark, sf001):
    from collections import Counter

    got = rows_of(ig.run_zone_lookup_changes(spark, sf001))
    files = pq.read_table(os.path.join(sf001, "landed_files.parquet")).to_pylist()
    zones = Counter(tuple(r.values()) for r in pq.read_table(os.path.join(sf001, "taxi_zones.parquet")).to_pylist())
    expected = []
    for f in files:
        if not f["file_name"].endswith(".csv"):
            continue
        rows = Counter()
        for d in _csv_rows(f["content"]):
            v = {k: (None if x == "" else x) for k, x in d.items()}
            rows[(int(v["locationid"]), v.get("borough"), v.get("zone"), v.get("service_zone"))] += 1
        for t in set(rows) | set(zones):
            if rows[t] != zones[t]:
                expected.append((f["file_id"], *t, rows[t], zones[t]))
    assert_same_rows(got, expected)


def test_validate_and_plan_requests(spark, sf001, odd):
    for folder in (sf001, odd):
        reqs = pq.read_table(os.path.join(folder, "job_requests.parquet")).to_pylist()
        marts = {"summarized_trip_cost", "trip_peak_time", "trip_peak_zones"}

        def ok(r):
            j, m = r["job"], r["month"]
            month_ok = m is not None and re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", m) is not None
            if j == "geo_ingestion":
                return True
            if j == "trip_ingestion":
                return (
                    r["trip_type"] in ("yellow_tripdata", "green_tripdata", "fhv_tripdata", "fhvhv_tripdata")
                    and r["year"] is not None
                    and re.fullmatch(r"[0-9]{4}", r["year"]) is not None
                    and (m is None or re.fullmatch(r"0[1-9]|1[0-2]", m) is not None)
                )
            if j == "trusted":
                return month_ok
            if j == "delivery":
                t = r["tables"]
                tables_ok = t is None or all(i.strip(" \t") in marts for i in t.split(","))
                return (m == "full" or month_ok) and tables_ok
            return False

        got = {r.request_id: (r.valid, r.error) for r in ig.run_validate_job_requests(spark, folder).collect()}
        assert len(got) == len(reqs)
        for r in reqs:
            valid, error = got[r["request_id"]]
            assert valid == ok(r), r
            assert (error is None) == valid
        plan = {}
        for r in sorted((r for r in reqs if ok(r)), key=lambda r: (r["requested_at"], r["request_id"])):
            k = (r["job"], r["trip_type"], r["year"], r["month"], r["tables"])
            if k not in plan:
                plan[k] = [r["request_id"], 0, r["requested_at"], r["requested_at"]]
            plan[k][1] += 1
            plan[k][3] = max(plan[k][3], r["requested_at"])
        expected = [(*k, *v) for k, v in plan.items()]
        assert_same_rows(rows_of(ig.run_job_request_plan(spark, folder)), expected)


def test_period_selection_agrees_with_python_regex_on_random_links(spark):
    rng = __import__("random").Random(11)
    # Made-up link fragments, whitespace of several kinds included.
    pieces = [
        "https://h/", "fhv_tripdata_2019-0", "fhvhv_tripdata_2019-0", "fhv_tripdata_2019-1", "fhv_tripdata_2020-0",
        "1", "3", "9", ".parquet", ".PARQUET", "?x=1", " ", " ", "\t", "\n", "x", "/", "_",
    ]
    hrefs = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 7))) for _ in range(600)]
    hrefs += ["https://h/fhv_tripdata_2019-05.parquet", "https://h/fhv_tripdata_2019-05.parquet ", "a fhv_tripdata_2019-12.parquet\n"]
    links = spark.createDataFrame([(1, i, h) for i, h in enumerate(hrefs)], "page_id bigint, pos int, href string")
    got = {r.pos: r.url for r in lk.select_period_links(links, "fhv_tripdata", "2019").collect()}
    pattern = re.compile(r"^.+fhv_tripdata_2019-\d{2}\.parquet\s?$")
    expected = {i: h.strip() for i, h in enumerate(hrefs) if pattern.match(h)}
    assert got == expected
    assert len(expected) >= 3
