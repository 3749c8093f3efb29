"""Web archives in ZIP packages: exact round trips, and packages that other tools could have made."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zipfile

import pytest

from peoplelens.llm import queries, warc, zip_packages


def digest(text: str | None) -> str:
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_pages_survive_the_round_trip(spark, tmp_path):
    texts = ["<p>Grüße</p>", "", None, "<p>Grüße</p>", "x" * 300_000, "one", "<p>Grüße</p>", "\r\n\r\nWARC/1.1\r\n", ""]
    urls = ["https://a.example/1?q=a b", None, "", "line\r\nbreak", "https://ü.example/", "u", "u", "u", "u"]
    rows = [(k, u, t, "x", 0) for k, (u, t) in enumerate(zip(urls, texts))]
    pages = spark.createDataFrame(rows[::-1] + [rows[0]], "page_id bigint, url string, html string, payload string, first int")
    found = warc.read_packages(warc.write_packages(pages, str(tmp_path / "all"))).collect()
    assert len(found) == 10 and len({(r.package, r.offset) for r in found}) == 10
    for r in found:
        k = int(r.record_id.removeprefix("urn:page:"))
        first = next(j for j, t in enumerate(texts) if (t or "") == (texts[k] or ""))
        assert (r.payload_bytes, r.payload_digest) == (len((texts[k] or "").encode()), digest(texts[k]))
        assert (r.record_type, r.refers_to) == (("response", None) if first == k else ("revisit", f"urn:page:{first}"))
        assert (r.payload is None) == (first != k) and (first != k or bytes(r.payload).decode() == (texts[k] or ""))
    again = warc.read_packages(warc.packages_in(spark, str(tmp_path / "all")))
    assert again.count() == 10
    large = warc.write_packages(pages, str(tmp_path / "large"), least=5)
    assert {r.record_id for r in warc.read_packages(large).filter("record_type = 'revisit'").collect()} == {"urn:page:3", "urn:page:6"}
    assert warc.read_packages(warc.write_packages(pages.limit(0), str(tmp_path / "none"))).count() == 0


def test_a_common_page_is_stored_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "COMMON", 3)
    pages = spark.range(900).selectExpr("id AS page_id", "'u' AS url", "IF(id % 2 = 1, 'same', IF(id % 3 = 0, string(id div 100), string(id))) AS html")
    found = {int(r.record_id[9:]): r for r in warc.read_packages(warc.write_packages(pages, str(tmp_path))).collect()}
    texts = {r.page_id: r.html for r in pages.collect()}
    first: dict[str, int] = {}
    for k in range(900):
        first.setdefault(texts[k], k)
    assert {k: r.refers_to for k, r in found.items()} == {k: None if first[t] == k else f"urn:page:{first[t]}" for k, t in texts.items()}


def test_ranges_hold_whole_records(spark, tmp_path):
    pages = spark.range(400).selectExpr("id AS page_id", "'u' AS url", "repeat(sha2(string(id), 512), 20) AS html")
    for path in [r.path for r in warc.write_packages(pages, str(tmp_path)).collect()]:
        cuts, (whole,) = warc.record_ranges(path, 2000), warc.record_ranges(path, 1 << 30)
        assert len(cuts) > 1 and [a for a, _ in cuts[1:]] == [b for _, b in cuts[:-1]] and (cuts[0][0], cuts[-1][1]) == whole
        with zip_packages.Package(path) as package:
            parts = [r.head["warc-record-id"] for a, b in cuts for r in warc.records(package.file, a, b)]
            assert parts == [r.head["warc-record-id"] for r in warc.records(package.file, *whole)]


def plain_record(name: str, block: bytes, kind: str = "resource") -> bytes:
    return f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:page:{name}>\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("zipped", [False, True])
def test_archives_of_other_tools_need_no_index(spark, tmp_path, zipped):
    made = [plain_record(str(k), b"\r\n" * k + b"body") for k in range(5)]
    data = b"".join(gzip.compress(r) if zipped else r for r in made)
    with zipfile.ZipFile(tmp_path / "a.wacz", "w") as package:
        package.writestr("datapackage.json", "{}", zipfile.ZIP_DEFLATED)
        package.writestr(f"archive/é.warc{'.gz' if zipped else ''}", data)
        package.comment = b"a comment that holds PK\x05\x06 and more than the twenty-two bytes of an end record"
    found = sorted(warc.read_packages(warc.packages_in(spark, str(tmp_path))).collect(), key=lambda r: r.record_id)
    assert [(r.record_type, bytes(r.payload)) for r in found] == [("resource", b"\r\n" * k + b"body") for k in range(5)]
    places = [sum(map(len, (gzip.compress(r) if zipped else r for r in made[:k]))) for k in range(5)]
    assert [r.offset - found[0].offset for r in found] == places


def test_large_packages_have_wide_directories(tmp_path):
    path = tmp_path / "many.zip"
    with zipfile.ZipFile(path, "w") as package:
        for k in range(66_000):
            package.writestr(f"m{k}", b"")
        with package.open("last", "w", force_zip64=True) as last:
            last.write(b"content")
    with zip_packages.Package(str(path)) as package:
        assert len(package.members) == 66_001 and package.read(package.members["last"]) == b"content"


def test_wide_sizes_and_places_come_from_the_extra_field():
    extra = b"\x99\x99\x02\x00ab" + b"\x01\x00\x10\x00" + (5 << 32).to_bytes(8, "little") + (6 << 32).to_bytes(8, "little")
    assert zip_packages._wide(extra, [True, False, True]) == [5 << 32, 0, 6 << 32]
    with pytest.raises(zip_packages.NotAPackage):
        zip_packages._wide(extra, [True, True, True])


@pytest.mark.parametrize("damage", [b"", b"no archive at all", None])
def test_damaged_packages_are_named(tmp_path, damage):
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as package:
        package.writestr("archive/a.warc", plain_record("1", b"x"))
    path = tmp_path / "bad.wacz"
    path.write_bytes(content.getvalue()[40:] if damage is None else damage)
    with pytest.raises(zip_packages.NotAPackage, match="bad.wacz"):
        warc.record_ranges(str(path))


def test_stored_pages_are_told_by_their_records(spark, tmp_path):
    rows = [(3, "u", "same"), (1, "v", "same"), (2, None, None)]
    spark.createDataFrame(rows, "page_id bigint, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = sorted(map(tuple, queries.archived_pages(spark, str(tmp_path)).collect()))
    assert found == [(1, 4, digest("same"), "response", None), (2, 0, digest(""), "response", None), (3, 4, digest("same"), "revisit", 1)]
