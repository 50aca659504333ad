"""Plain-Python versions of the job rules, used as independent expectations."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq


def load(tables_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{table}.parquet").to_pylist()


def py_sanitize(text):
    if text is None:
        return None
    out = text.lower().replace("\t", "____")
    for n in (5, 3, 2):
        out = out.replace(" " * n, "____")
    return out


def py_count(text):
    if text is None:
        return None
    return len(text.strip().replace(" ", ""))


def py_newlines(text):
    return None if text is None else text.replace("\r\n", "\n").replace("\r", "\n")


def apply_changes(buckets: list[dict], changes: list[dict]) -> dict[str, dict]:
    """The collection after applying events per key in (cluster_time, change_id) order."""
    coll = {b["_id"]: {k: v for k, v in b.items()} for b in buckets}
    seen = {}
    for c in changes:
        seen[c["change_id"]] = c
    for c in sorted(seen.values(), key=lambda e: (e["cluster_time"], e["change_id"])):
        key, op, doc = c["document_key"], c["operation_type"], c["full_document"]
        if op in ("insert", "replace", "update") and doc is not None:
            coll[key] = dict(doc, _id=key)
        elif op == "delete":
            coll.pop(key, None)
    return coll


def version_history(changes: list[dict]) -> list[tuple]:
    seen = {c["change_id"]: c for c in changes}
    by_key: dict[str, list] = {}
    for c in seen.values():
        op, doc = c["operation_type"], c["full_document"]
        if (op in ("insert", "replace", "update") and doc is not None) or op == "delete":
            by_key.setdefault(c["document_key"], []).append(c)
    out = []
    for key, evs in by_key.items():
        evs.sort(key=lambda e: (e["cluster_time"], e["change_id"]))
        for i, e in enumerate(evs):
            if e["operation_type"] == "delete":
                continue
            nxt = evs[i + 1]["cluster_time"] if i + 1 < len(evs) else None
            doc = e["full_document"]
            out.append((key, e["change_id"], e["cluster_time"], nxt, nxt is None, doc["account_id"], doc["transaction_count"]))
    return out


def _unwrap_long(v):
    if isinstance(v, dict):
        v = v.get("$numberInt", v.get("$numberLong"))
    return None if v is None else int(v)


def _unwrap_date(v):
    if v is None:
        return None
    d = v["$date"] if isinstance(v, dict) else v
    if isinstance(d, dict):
        ms = int(d["$numberLong"])
        return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=ms)
    return dt.datetime.fromisoformat(d.replace("Z", "+00:00"))


def parse_line(line: str):
    """A typed document, or None when the line is not one JSON object."""
    try:
        d = json.loads(line.strip())
    except ValueError:
        return None
    if not isinstance(d, dict):
        return None
    oid = d.get("_id")
    oid = oid.get("$oid") if isinstance(oid, dict) else oid
    txs = d.get("transactions")
    if txs is not None:
        txs = [
            (
                _unwrap_date(t.get("date")),
                _unwrap_long(t.get("amount")),
                t.get("transaction_code"),
                t.get("symbol"),
                t.get("price"),
                t.get("total"),
            )
            for t in txs
        ]
    return {
        "_id": oid,
        "account_id": _unwrap_long(d.get("account_id")),
        "transaction_count": _unwrap_long(d.get("transaction_count")),
        "bucket_start_date": _unwrap_date(d.get("bucket_start_date")),
        "bucket_end_date": _unwrap_date(d.get("bucket_end_date")),
        "transactions": txs,
    }
