"""Plain Python versions of the sync rules, one listing at a time, for comparison in the tests."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import duckdb


def rows(base: str, table: str) -> list[dict]:
    """A table's rows as dictionaries."""
    found = duckdb.connect().execute(f"SELECT * FROM read_parquet('{base}/{table}.parquet')")
    names = [c[0] for c in found.description]
    return [dict(zip(names, r)) for r in found.fetchall()]


def split(name: str) -> tuple[str, str | None]:
    """Stem and extension as written."""
    start = len(name) - len(name.lstrip("."))
    dot = name.rfind(".", start)
    return (name, None) if dot < 0 else (name[:dot], name[dot + 1:] or None)


def product(name: str) -> int | None:
    """Product code of an accepted file name."""
    stem = split(name)[0]
    if not stem or any(unicodedata.category(c) != "Nd" for c in stem):
        return None
    value = int("".join(str(unicodedata.decimal(c)) for c in stem))
    return value if value < 2**63 else None


class Listings:
    """All listings of a folder of tables: distinct regular files per listing."""

    def __init__(self, base: str):
        self.files: dict[int, dict[str, datetime | None]] = defaultdict(dict)
        for e in rows(base, "dir_entries"):
            if e["is_file"]:
                self.files[e["snapshot_id"]][e["name"]] = e["mtime"]
        self.modes = {r["root"]: r["sync_mode"] for r in rows(base, "share_roots")}
        self.markers = sorted({(m["arrived_at"], m["snapshot_id"], m["root"], m["run_ts"])
                               for m in rows(base, "snapshot_markers")})

    def newest(self, snapshot_id: int) -> dict[int, tuple[str | None, datetime, str]] | None:
        """Per product: extension, time and name of its newest file; None if the listing failed."""
        files = self.files.get(snapshot_id, {})
        if None in files.values():
            return None
        best: dict[int, tuple[str | None, datetime, str]] = {}
        for name in sorted(files, key=lambda n: n.encode()):
            code = product(name)
            if code is not None and (code not in best or files[name] > best[code][1]):
                ext = split(name)[1]
                best[code] = (ext and ext.lower(), files[name], name)
        return best

    def qualifying(self, mode: str) -> list[tuple[datetime, int, str, datetime]]:
        """Markers in order of arrival that no newer one of their root came before."""
        last: dict[str, int] = {}
        kept = []
        for marker in self.markers:
            _, snapshot, root, _ = marker
            if self.modes.get(root) == mode and snapshot > last.get(root, -1):
                last[root] = snapshot
                kept.append(marker)
        return kept


def catalog(base: str) -> dict[str, list[tuple]]:
    """Catalog rows per root: product_id, ext, updated_at."""
    held: dict[str, list[tuple]] = defaultdict(list)
    for r in rows(base, "image_catalog"):
        held[r["root"]].append((r["product_id"], r["ext"], r["updated_at"]))
    return held


def mirror(old: list[tuple], newest: dict) -> tuple[list[tuple], Counter]:
    """Catalog rows after a listing, and how many were inserted, updated and deleted."""
    new, done = [], Counter()
    for code, ext, at in old:
        if code is None or code not in newest:
            done["deletes"] += 1
            continue
        file_ext, file_at, _ = newest[code]
        if (None not in (ext, file_ext) and ext != file_ext) or (at is not None and at != file_at):
            done["updates"] += 1
            ext, at = file_ext, file_at
        new.append((code, ext, at))
    for code in newest.keys() - {r[0] for r in old}:
        done["inserts"] += 1
        new.append((code, *newest[code][:2]))
    return new, done


def hourly_runs(first: datetime, last: datetime) -> list[datetime]:
    """Full hours from 07:00 to 18:00 in São Paulo, three hours behind UTC, as UTC times."""
    at, found = first.replace(minute=0, second=0, microsecond=0), []
    while at <= last + timedelta(days=1):
        if 7 <= (at - timedelta(hours=3)).hour < 19:
            found.append(at)
        at += timedelta(hours=1)
    return found


def touch_growth(base: str) -> set[tuple]:
    """Rows that each qualifying touch listing adds, by keeping the catalog row by row."""
    listings, held = Listings(base), defaultdict(list)
    for r in rows(base, "touch_catalog"):
        held[r["root"]].append((r["stem"], r["ext"]))
    found = set()
    for _, snapshot, root, _ in listings.qualifying("touch"):
        had = set(held[root])
        pairs = [split(name) for name in listings.files.get(snapshot, {})]
        nulls = [p for p in pairs if p[1] is None]
        others = {p for p in pairs if p[1] is not None} - had
        held[root] += [*nulls, *others]
        found.add((snapshot, root, len(nulls), len(nulls) - len(set(nulls) - had), len(others),
                   len(held[root])))
    return found
