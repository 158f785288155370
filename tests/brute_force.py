"""A plain-Python replay of the warehouse load, used as a test oracle.

It follows the rules row by row with dictionaries, on inputs small enough
for one process, so that the Spark jobs can be compared with an independent
implementation.
"""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd

from shelfwise.model import DIMENSIONS, TYPE2


def _none(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    return v


def first_sent(purchases: pd.DataFrame, before: dt.datetime) -> dict[int, dict]:
    rows = purchases[purchases["extracted_at"] < before].sort_values("extracted_at", kind="stable")
    out = {}
    for r in rows.to_dict("records"):
        if r["id"] not in out:
            out[r["id"]] = r
    return out


class BruteWarehouse:
    def __init__(self):
        self.dims = {d.name: [] for d in DIMENSIONS}
        self.fact: dict[int, dict] = {}
        self.reports = []
        self.held = {}

    def _latest(self, name, ident):
        spec = next(d for d in DIMENSIONS if d.name == name)
        keys = [r[spec.key] for r in self.dims[name] if r[spec.id] == ident]
        return max(keys) if keys else None

    def _owner(self, name, key):
        spec = next(d for d in DIMENSIONS if d.name == name)
        for r in self.dims[name]:
            if r[spec.key] == key:
                return r[spec.id]
        return None

    def run_dimension(self, spec, snap: pd.DataFrame, t: dt.datetime):
        """One dimension's sync from one snapshot; returns its report and held rows."""
        held_rows = []
        rows = self.dims[spec.name]
        max_key = max([r[spec.key] for r in rows], default=0)
        if spec.parent:
            for r in rows:
                if r[spec.parent_key] is not None:
                    owner = self._owner(spec.parent, r[spec.parent_key])
                    if owner is not None:
                        r[spec.parent_key] = self._latest(spec.parent, owner)
        incoming = {}
        held_ids = set()
        for s in snap.to_dict("records"):
            vals = {w: _none(s[src]) for src, w in spec.attributes}
            pid = _none(s[spec.parent_source_id]) if spec.parent else None
            pkey = None
            if spec.parent and pid is not None:
                pkey = self._latest(spec.parent, pid)
                if pkey is None:
                    held_ids.add(s["id"])
                    held_rows.append((spec.name, s["id"], "parent"))
                    continue
            incoming[s["id"]] = (vals, pid, pkey)

        def differs(r, vals, pid):
            if any(r[a] != vals[a] for a in spec.attribute_columns):
                return True
            if spec.parent:
                cur = self._owner(spec.parent, r[spec.parent_key]) if r[spec.parent_key] is not None else None
                return cur != pid
            return False

        def new_row(ident, vals, pkey):
            r = {spec.id: ident, **vals, "open_close_cd": "Y", "row_insrt_tms": t, "row_updt_tms": t}
            if spec.parent:
                r[spec.parent_key] = pkey
            return r

        fresh = []
        if spec.policy == TYPE2:
            open_by_id = {r[spec.id]: r for r in rows if r["open_close_cd"] == "Y"}
            ever = {r[spec.id] for r in rows}
            for ident, (vals, pid, pkey) in incoming.items():
                cur = open_by_id.get(ident)
                if cur is None:
                    fresh.append((ident in ever, new_row(ident, vals, pkey)))
                elif differs(cur, vals, pid):
                    cur["open_close_cd"], cur["row_updt_tms"] = "N", t
                    fresh.append((True, new_row(ident, vals, pkey)))
            for ident, cur in open_by_id.items():
                if ident not in incoming and ident not in held_ids:
                    cur["open_close_cd"], cur["row_updt_tms"] = "N", t
        else:
            by_id = {r[spec.id]: r for r in rows}
            for ident, (vals, pid, pkey) in incoming.items():
                cur = by_id.get(ident)
                if cur is None:
                    fresh.append((False, new_row(ident, vals, pkey)))
                elif differs(cur, vals, pid):
                    cur.update(vals)
                    if spec.parent:
                        cur[spec.parent_key] = pkey
                    cur["row_updt_tms"] = t
        fresh.sort(key=lambda x: (x[0], x[1][spec.id]))
        for i, (_, r) in enumerate(fresh):
            r[spec.key] = max_key + i + 1
            rows.append(r)
        report = {
            "inserted": sum(r["row_insrt_tms"] == t for r in rows),
            "closed": sum(r["open_close_cd"] == "N" and r["row_updt_tms"] == t for r in rows),
            "overwritten": sum(r["open_close_cd"] == "Y" and r["row_updt_tms"] == t
                               and r["row_insrt_tms"] < t for r in rows),
            "held_back": len(held_ids),
        }
        return report, held_rows

    def run(self, snapshots: dict[str, pd.DataFrame], purchases: pd.DataFrame, day: dt.date):
        t = dt.datetime.combine(day, dt.time())
        held_rows = []
        report = {}
        for spec in DIMENSIONS:
            snap = snapshots[spec.source]
            snap = snap[snap["snapshot_date"] == day]
            report[spec.name], held = self.run_dimension(spec, snap, t)
            held_rows.extend(held)
        sales = first_sent(purchases, t + dt.timedelta(days=1))
        appended = held = 0
        for ident, s in sales.items():
            if ident in self.fact:
                continue
            locn = self._latest("store", s["store_id"])
            pdt = self._latest("product", s["product_id"])
            cust_id = _none(s["customer_id"])
            cust = self._latest("customer", cust_id) if cust_id is not None else None
            reason = ("store" if locn is None else "product" if pdt is None
                      else "customer" if cust_id is not None and cust is None else None)
            if reason:
                held += 1
                held_rows.append(("sales", ident, reason))
                continue
            appended += 1
            self.fact[ident] = {
                "sls_id": ident, "locn_ky": locn, "pdt_ky": pdt, "customer_ky": cust,
                "transaction_time": s["transaction_time"], "qty": s["quantity"], "amt": s["amount"],
                "dscnt": _none(s["discount"]), "open_close_cd": "Y", "row_insrt_tms": t, "row_updt_tms": t}
        report["sales"] = {"inserted": appended, "closed": 0, "overwritten": 0, "held_back": held}
        self.reports.append((day, report))
        self.held[day] = held_rows
