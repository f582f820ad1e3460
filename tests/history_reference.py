"""A plain-Python, row-by-row statement of versioned-history rules, used to test the Spark jobs."""

from __future__ import annotations

from collections import defaultdict


def latest_per_day(changes, key, day, order):
    best = {}
    for ch in changes:
        k = (ch[key], ch[day])
        rank = tuple(ch[c] for c in order)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, ch)
    return [v[1] for v in best.values()]


def apply_history(dim, changes, key, dim_id, tracked, carry=(), allow_new=True):
    """Apply one change per (key, effective_date) in date order, one key at a time."""
    versions = [dict(v) for v in dim]
    open_by_key = {v[key]: v for v in versions if v["date_to"] is None}
    by_key = defaultdict(list)
    for ch in changes:
        by_key[ch[key]].append(ch)
    created = []
    for k, rows in by_key.items():
        current = open_by_key.get(k)
        for ch in sorted(rows, key=lambda r: r["effective_date"]):
            eff = ch["effective_date"]
            values = {c: ch[c] for c in tracked}
            if current is None:
                if not allow_new:
                    break
                current = {key: k, "date_from": eff, "date_to": None, **values,
                           **{c: None for c in carry}}
                created.append(current)
                continue
            if current["date_from"] is not None and eff < current["date_from"]:
                continue
            if all(current[c] == values[c] for c in tracked):
                continue
            if current["date_from"] == eff:
                current.update(values)
                continue
            current["date_to"] = eff
            current = {key: k, "date_from": eff, "date_to": None, **values,
                       **{c: current[c] for c in carry}}
            created.append(current)
    next_id = max((v[dim_id] for v in versions), default=0)
    for v in sorted(created, key=lambda v: (v["date_from"], v[key])):
        next_id += 1
        v[dim_id] = next_id
    return versions + created
