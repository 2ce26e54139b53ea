"""A plain-Python model of change application, used as a brute-force check.

Cells are ``{(row_key, family, qualifier): {ts: value}}``; records are dicts with the
change-log columns.  Records are applied one at a time in (seq, op, family, qualifier,
ts) order per row, straight from their definitions.
"""

from __future__ import annotations

from collections import defaultdict

FAMILIES = {"info", "stats", "details"}
OPS = {"put", "increment", "delete", "delete_column", "delete_family", "delete_row",
       "check_and_put", "check_and_delete", "get"}


def cells_state(rows) -> dict:
    state: dict = defaultdict(dict)
    for r in rows:
        state[(bytes(r["row_key"]), r["family"], bytes(r["qualifier"]))][r["ts"]] = bytes(r["value"])
    return state


def _b(v):
    return None if v is None else bytes(v)


def distinct(records):
    seen, out = set(), []
    for r in records:
        key = tuple((k, _b(v) if isinstance(v, (bytes, bytearray, memoryview)) else v) for k, v in sorted(r.items()))
        if key not in seen:
            seen.add(key)
            out.append(r)
    return out


REQUEST_ORDER = ["get", "check_and_put", "check_and_delete", "put", "increment", "delete",
                 "delete_column", "delete_family", "delete_row"]


def order_key(r):
    rank = REQUEST_ORDER.index(r["op"]) + 1 if r["op"] in REQUEST_ORDER else 0
    return (r["seq"], rank, r["op"] or "", r["family"] or "", _b(r["qualifier"]) or b"",
            r["ts"] if r["ts"] is not None else 0)


def newest(versions: dict):
    if not versions:
        return None
    return versions[max(versions)]


def version_deletes(state: dict, records) -> dict:
    dels = [r for r in distinct(records) if r["op"] == "delete" and r["row_key"] is not None
            and r["family"] is not None and r["qualifier"] is not None]
    dels.sort(key=lambda r: (r["seq"], r["ts"] is None, r["ts"] or 0))
    for r in dels:
        vs = state.get((_b(r["row_key"]), r["family"], _b(r["qualifier"])), {})
        if r["ts"] is None:
            if vs:
                del vs[max(vs)]
        else:
            vs.pop(r["ts"], None)
    return state


def conditional(state: dict, records):
    recs = [r for r in distinct(records) if r["op"] in ("check_and_put", "check_and_delete")
            and r["row_key"] is not None]
    fields = ["family", "qualifier", "op", "ts", "value", "delta", "check_family", "check_qualifier", "check_value", "sent_at"]
    recs.sort(key=lambda r: (_b(r["row_key"]), r["seq"], *[(r[c] is not None, r[c]) if r[c] is not None else (False,) for c in fields]))
    results = []
    for r in recs:
        row = _b(r["row_key"])
        current = newest(state.get((row, r["check_family"], _b(r["check_qualifier"])), {}))
        holds = current is None if r["check_value"] is None else current == _b(r["check_value"])
        complete = r["family"] is not None and r["qualifier"] is not None and (
            r["op"] == "check_and_delete" or (r["ts"] is not None and r["value"] is not None))
        applied = holds and complete
        if applied:
            coord = (row, r["family"], _b(r["qualifier"]))
            if r["op"] == "check_and_put":
                state.setdefault(coord, {})[r["ts"]] = _b(r["value"])
            else:
                vs = state.get(coord, {})
                for t in [t for t in vs if r["ts"] is None or t <= r["ts"]]:
                    del vs[t]
        results.append((r["seq"], applied))
    return results, state


def increments(state: dict, records):
    incs = [r for r in distinct(records) if r["op"] == "increment" and r["row_key"] is not None
            and r["qualifier"] is not None and r["delta"] is not None and r["family"] in FAMILIES]
    per_req: dict = defaultdict(int)
    for r in incs:
        per_req[(r["seq"], _b(r["row_key"]), r["family"], _b(r["qualifier"]))] += r["delta"]
    out = []
    running: dict = {}
    for (seq, row, fam, qual), d in sorted(per_req.items()):
        coord = (row, fam, qual)
        if coord not in running:
            start = newest(state.get(coord, {}))
            ok = start is None or len(start) == 8
            running[coord] = [ok, int.from_bytes(start, "big", signed=True) if ok and start else 0]
        ok, value = running[coord]
        value += d
        running[coord][1] = value
        out.append((seq, row, fam, qual, value if ok else None, ok))
    return out


def invalid_reason(r):
    """The first validation rule a record breaks, or None."""
    op, fam = r["op"], r["family"]
    if op not in OPS:
        return "unknown_op"
    if r["row_key"] is None:
        return "no_row_key"
    if op == "delete_row" and fam is not None:
        return "bad_family"
    if op == "get" and fam is not None and fam not in FAMILIES:
        return "bad_family"
    if op not in ("get", "delete_row") and fam not in FAMILIES:
        return "bad_family"
    if op in ("put", "increment", "delete", "delete_column", "check_and_put", "check_and_delete") \
            and r["qualifier"] is None:
        return "no_qualifier"
    if op in ("put", "check_and_put") and r["ts"] is None:
        return "no_version"
    if op in ("put", "check_and_put") and r["value"] is None:
        return "no_value"
    if op == "increment" and r["delta"] is None:
        return "no_delta"
    if op in ("check_and_put", "check_and_delete") and (
            r["check_family"] not in FAMILIES or r["check_qualifier"] is None):
        return "bad_check"
    return None


def change_log(state: dict, records, max_versions: int = 3):
    """Every distinct record applied in order per row; returns (results, snapshot)."""
    recs = distinct(records)
    results = []
    by_row: dict = defaultdict(list)
    for r in recs:
        if r["row_key"] is None:
            results.append((r["seq"], r["op"], "invalid:" + invalid_reason(r)))
        else:
            by_row[_b(r["row_key"])].append(r)
    # coordinates each row reads: named targets, checked cells, broad gets
    loaded = set()
    for row, rs in by_row.items():
        for r in rs:
            if r["family"] is not None and r["qualifier"] is not None:
                loaded.add((row, r["family"], _b(r["qualifier"])))
            if r["check_family"] is not None and r["check_qualifier"] is not None:
                loaded.add((row, r["check_family"], _b(r["check_qualifier"])))
            if r["op"] == "get" and (r["family"] is None or r["qualifier"] is None):
                for c in state:
                    if c[0] == row and (r["family"] is None or c[1] == r["family"]):
                        loaded.add(c)
    loaded = {c for c in loaded if c in state}
    live = {c: dict(state[c]) for c in loaded}
    tombs = []
    for row, rs in by_row.items():
        rs.sort(key=order_key)
        for r in rs:
            reason = invalid_reason(r)
            op, fam, qual, ts = r["op"], r["family"], _b(r["qualifier"]), r["ts"]
            status = "applied"
            coord = (row, fam, qual)
            if reason is not None:
                status = "invalid:" + reason
            elif op in ("check_and_put", "check_and_delete"):
                cur = newest(live.get((row, r["check_family"], _b(r["check_qualifier"])), {}))
                holds = cur is None if r["check_value"] is None else cur == _b(r["check_value"])
                if not holds:
                    status = "not_applied"
                elif op == "check_and_put":
                    live.setdefault(coord, {})[ts] = _b(r["value"])
                else:
                    vs = live.get(coord, {})
                    for t in [t for t in vs if ts is None or t <= ts]:
                        del vs[t]
            elif op == "put":
                live.setdefault(coord, {})[ts] = _b(r["value"])
            elif op == "delete":
                vs = live.get(coord, {})
                if ts is None and vs:
                    del vs[max(vs)]
                elif ts is not None and ts in vs:
                    del vs[ts]
                else:
                    status = "not_applied"
            elif op in ("delete_column", "delete_family", "delete_row"):
                for c, vs in live.items():
                    if c[0] == row and (op == "delete_row" or c[1] == fam) and (op != "delete_column" or c == coord):
                        for t in [t for t in vs if ts is None or t <= ts]:
                            del vs[t]
                if op != "delete_column":
                    tombs.append((row, fam if op == "delete_family" else None, ts))
            elif op == "increment":
                vs = live.get(coord, {})
                cur = newest(vs)
                if cur is not None and len(cur) != 8:
                    status = "bad_counter"
                else:
                    value = (int.from_bytes(cur, "big", signed=True) if cur is not None else 0) + r["delta"]
                    sent_ms = int(r["sent_at"].timestamp() * 1000)
                    new_ts = ts if ts is not None else max(sent_ms, max(vs) + 1 if vs else 0)
                    live.setdefault(coord, {})[new_ts] = value.to_bytes(8, "big", signed=True)
            else:
                hits = [vs for c, vs in live.items() if c[0] == row and vs
                        and (fam is None or c[1] == fam) and (qual is None or c[2] == qual)
                        and (ts is None or ts in vs)]
                status = "found" if hits else "missing"
            results.append((r["seq"], op, status))
    snapshot = set()
    for c, vs in state.items():
        if c in loaded:
            continue
        for t, v in vs.items():
            gone = any(row == c[0] and (fam is None or fam == c[1]) and (b is None or t <= b)
                       for row, fam, b in tombs)
            if not gone:
                snapshot.add((c[0], c[1], c[2], t, v))
    for c, vs in live.items():
        for t in sorted(vs, reverse=True)[:max_versions]:
            snapshot.add((c[0], c[1], c[2], t, vs[t]))
    return results, snapshot
