"""The CSV readers against a character-by-character parser, over every staged file."""

from __future__ import annotations

import os

import duckdb
import pytest

from trackflow.functions.text import CHECKER_NULL_TOKENS
from trackflow.plans import files

SONG_COLUMNS = ["song_id", "song_name", "duration_ms", "url", "popularity", "song_added", "album_id", "artist_id"]


def split_records(body: str):
    """Records as lists of (text, quoted) fields, or None when quotes are unbalanced or stray."""
    records, fields, field, quoted, i, n = [], [], [], False, 0, len(body)
    at_start = True
    while i < n:
        ch = body[i]
        if at_start and ch == '"':
            quoted, at_start, i = True, False, i + 1
            while True:
                if i >= n:
                    return None
                if body[i] == '"':
                    if i + 1 < n and body[i + 1] == '"':
                        field.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                field.append(body[i])
                i += 1
            if i < n and body[i] not in ',\r\n':
                return None
            continue
        if ch == '"':
            return None
        if ch == ",":
            fields.append(("".join(field), quoted))
            field, quoted, at_start = [], False, True
        elif ch == "\n" or (ch == "\r" and i + 1 < n and body[i + 1] == "\n"):
            fields.append(("".join(field), quoted))
            records.append(fields)
            fields, field, quoted, at_start = [], [], False, True
            if ch == "\r":
                i += 1
        else:
            field.append(ch)
            at_start = False
        i += 1
    if field or fields or not at_start or quoted:
        fields.append(("".join(field), quoted))
        records.append(fields)
    return records


def load_rows(path, body):
    recs = split_records(body)
    if not recs:
        return None
    header, data = recs[0], recs[1:]
    skip = 1 if header and header[0] == ("", False) else 0
    if len(header) - skip != len(SONG_COLUMNS):
        return None
    out = []
    for no, rec in enumerate(data, 1):
        if len(rec) - skip != len(SONG_COLUMNS):
            return None
        values = []
        for (text, quoted), name in zip(rec[skip:], SONG_COLUMNS):
            value = None if (not quoted and (text in ("NULL", "null") or text == "")) else text
            if name in ("duration_ms", "popularity") and value is not None:
                digits = value[:-2] if value.endswith(".0") else value
                if not digits.lstrip("+-").isdigit() or digits.count("+") + digits.count("-") > 1 or digits[:1] not in "+-0123456789":
                    return None
                value = int(digits)
            values.append(value)
        out.append((path, no, *values))
    return out


def _staged(root, where):
    con = duckdb.connect()
    return con.execute(
        f"SELECT path, body, modified_at FROM read_parquet('{root}/staged_files.parquet') WHERE {where}"
    ).fetchall()


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_read_staged_csv_matches_brute_force(spark, data_root, dataset):
    root = os.path.join(data_root, dataset)
    want = []
    for path, body, _ in _staged(root, "starts_with(path, 'transformed_data/songs_data/') AND ends_with(path, '.csv')"):
        rows = load_rows(path, body)
        want.extend(rows or [])
    got = [tuple(r) for r in files.read_staged_csv(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_read_latest_csv_matches_brute_force(spark, data_root, dataset):
    root = os.path.join(data_root, dataset)
    candidates = _staged(root, "starts_with(path, 'transformed_data/songs_data/') AND ends_with(path, '.csv')")
    path, body, _ = sorted(candidates, key=lambda r: (-r[2].timestamp(), r[0]))[0]
    recs = split_records(body)
    header = [t for t, _ in recs[0]]
    want = []
    for no, rec in enumerate(recs[1:], 1):
        values = []
        for name in SONG_COLUMNS:
            pos = header.index(name) if name in header else None
            text = rec[pos][0] if pos is not None and pos < len(rec) else None
            values.append(None if text is None or text in CHECKER_NULL_TOKENS else text)
        want.append((no, *values))
    got = [tuple(r) for r in files.read_latest_csv(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


TABLES = {
    "song": ("transformed_data/songs_data/", SONG_COLUMNS, {"duration_ms", "popularity"}),
    "albums": ("transformed_data/albums_data/", ["album_id", "name", "release_date", "total_tracks", "url"], {"total_tracks"}),
    "artists": ("transformed_data/artists_data/", ["artist_id", "artist_name", "external_url"], set()),
}


def load_table_rows(body, columns, integers):
    recs = split_records(body)
    if not recs:
        return None
    header, data = recs[0], recs[1:]
    skip = 1 if header and header[0] == ("", False) else 0
    if len(header) - skip != len(columns):
        return None
    out = []
    for rec in data:
        if len(rec) - skip != len(columns):
            return None
        values = []
        for (text, quoted), name in zip(rec[skip:], columns):
            value = None if (not quoted and text in ("NULL", "null", "")) else text
            if name in integers and value is not None:
                digits = value[:-2] if value.endswith(".0") else value
                body_digits = digits[1:] if digits[:1] in "+-" else digits
                if not body_digits.isdigit():
                    return None
                value = int(digits)
            values.append(value)
        out.append(tuple(values))
    return out


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_bulk_load_matches_brute_force(spark, data_root, dataset):
    root = os.path.join(data_root, dataset)
    want_report, want_rows = set(), {t: [] for t in TABLES}
    for table, (prefix, columns, integers) in TABLES.items():
        for path, body, _ in _staged(root, f"starts_with(path, '{prefix}') AND ends_with(path, '.csv')"):
            rows = load_table_rows(body, columns, integers)
            want_report.add((path, table, "rejected" if rows is None else "loaded", 0 if rows is None else len(rows)))
            want_rows[table].extend(rows or [])
    got = {tuple(r) for r in files.bulk_load_tables(spark, root).collect()}
    assert got == want_report
    counts = {r.table_name: r.row_count for r in files.verify_load_counts(spark, root).collect()}
    assert counts == {t: len(rows) for t, rows in want_rows.items()}
    scanned = [tuple(r) for r in files.scan_loaded_table(spark, root).collect()]
    assert sorted(scanned, key=repr) == sorted(want_rows["song"], key=repr)


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_quality_check_run_matches_brute_force(spark, data_root, dataset):
    root = os.path.join(data_root, dataset)
    rules = {
        "songs": ("transformed_data/songs_data/", SONG_COLUMNS, "song_id", ["song_id", "song_name", "album_id", "artist_id"]),
        "albums": ("transformed_data/albums_data/", TABLES["albums"][1], "album_id", ["album_id", "name", "release_date"]),
        "artists": ("transformed_data/artists_data/", TABLES["artists"][1], "artist_id", ["artist_id", "artist_name"]),
    }
    want = set()
    for name, (prefix, columns, key, required) in rules.items():
        candidates = _staged(root, f"starts_with(path, '{prefix}') AND ends_with(path, '.csv')")
        _path, body, _ = sorted(candidates, key=lambda r: (-r[2].timestamp(), r[0]))[0]
        recs = split_records(body)
        header = [t for t, _ in recs[0]]
        table = []
        for rec in recs[1:]:
            row = {}
            for c in columns:
                pos = header.index(c) if c in header else None
                text = rec[pos][0] if pos is not None and pos < len(rec) else None
                row[c] = None if text is None or text in CHECKER_NULL_TOKENS else text
            table.append(row)
        n = len(table)
        want.add((name, "row_count", None, n, n >= 1))
        first = next(((c, sum(r[c] is None for r in table)) for c in required if any(r[c] is None for r in table)), None)
        want.add((name, "nulls", first[0] if first else None, first[1] if first else 0, first is None))
        surplus = n - len({r[key] for r in table})
        want.add((name, "duplicates", key, surplus, surplus == 0))
    got = {tuple(r) for r in files.quality_check_run(spark, root).collect()}
    assert got == want
