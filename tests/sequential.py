"""A one-request-at-a-time model of PIN service, in plain Python, for checking the Spark jobs.

It follows the service rules literally: each request sees the registry as all
earlier requests left it, including new PINs its version inherits from ancestors.
"""

from __future__ import annotations

from pinledger.config import PIN_CEILING

ACTIVE = (1, 3)


def _net(adds, deletes):
    """{version: {objectid: image or None}} with the highest state deciding."""
    best = {}
    for r in adds:
        k = (r["named_version"], r["objectid"])
        cand = (r["state_id"], 1)
        if k not in best or cand > best[k][0]:
            best[k] = (cand, r.asDict())
    for r in deletes:
        k = (r["named_version"], r["objectid"])
        cand = (r["state_id"], 0)
        if k not in best or cand > best[k][0]:
            best[k] = (cand, None)
    out = {}
    for (v, o), (_, img) in best.items():
        out.setdefault(v, {})[o] = img
    return out


class Registry:
    def __init__(self, parcels, versions, adds, deletes, pin_log):
        self.base = {r["objectid"]: r.asDict() for r in parcels}
        self.parent = {r["named_version"]: r["parent_version"] for r in versions}
        self.changes = _net(adds, deletes)
        self.log = {r["pin_assigned"] for r in pin_log}

    def chain(self, v):
        """v, its parent, ... up to but excluding the root."""
        out = []
        while v is not None and self.parent.get(v) is not None:
            out.append(v)
            v = self.parent[v]
        return out

    def view(self, v):
        rows = dict(self.base)
        for anc in reversed(self.chain(v)):
            for o, img in self.changes.get(anc, {}).items():
                if img is None:
                    rows.pop(o, None)
                else:
                    rows[o] = img
        return rows


def serve(reg: Registry, requests, seed: int, order=("received_at", "request_id")):
    """Serve distinct requests in ``order``; returns {request_id: (version, outcome, n, first, last)}."""
    seen, out, counter = set(), {}, seed
    for r in sorted(requests, key=lambda r: tuple(r[c] for c in order)):
        if r["request_id"] in seen:
            continue
        seen.add(r["request_id"])
        v = r["username"].replace(".", "_")
        if v not in reg.parent:
            out[r["request_id"]] = (v, "unknown_version", 0, None, None)
            continue
        ka, km = r["addr_std"] or "", r["mapreg"] or ""
        view = reg.view(v)
        cands = sorted(o for o, p in view.items()
                       if p["status"] in ACTIVE and p["pin"] is None
                       and (p["addr_std"] or "") == ka and (p["mapreg"] or "") == km)
        if not cands:
            out[r["request_id"]] = (v, "no_match", 0, None, None)
            continue
        numbers = list(range(counter + 1, counter + len(cands) + 1))
        counter += len(cands)
        assert counter <= PIN_CEILING
        held = {p["pin"] for p in view.values() if p["status"] in ACTIVE and p["pin"] is not None}
        if any(n in held for n in numbers):
            verdict = "collision"
        elif any(n in reg.log for n in numbers):
            verdict = "audit_conflict"
        else:
            verdict = "assigned"
            mine = reg.changes.setdefault(v, {})
            for o, n in zip(cands, numbers):
                img = dict(view[o])
                img["pin"] = n
                mine[o] = img
                reg.log.add(n)
        out[r["request_id"]] = (v, verdict, len(cands), numbers[0], numbers[-1])
    return out
