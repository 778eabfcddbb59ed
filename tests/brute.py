"""Plain-Python versions of the graph algorithms, for checking the Spark jobs."""

from __future__ import annotations

from collections import defaultdict, deque


def pagerank(vertices, edges, iterations=20, reset=0.15, initial=None):
    out = defaultdict(list)
    for s, d in edges:
        out[s].append(d)
    r = {v: (reset if initial is None else initial) for v in vertices}
    for _ in range(iterations):
        acc = {v: 0.0 for v in vertices}
        for s, ds in out.items():
            for d in ds:
                acc[d] += r[s] / len(ds)
        r = {v: reset + (1 - reset) * acc[v] for v in vertices}
    return r


def shortest(vertices, edges, source):
    """Labels (dist, hops, path) by Bellman-Ford over the full label order."""
    best = {source: (0.0, 0, (source,))} if source in vertices else {}
    for _ in range(len(vertices) + 1):
        changed = False
        for s, d, w in edges:
            if s in best and w is not None:
                ds, hs, ps = best[s]
                cand = (ds + w, hs + 1, ps + (d,))
                if d not in best or cand < best[d]:
                    best[d] = cand
                    changed = True
        if not changed:
            return best
    raise RuntimeError("negative cycle")


def hops_from(edges, source, reverse=False):
    adj = defaultdict(list)
    for s, d in edges:
        if reverse:
            adj[d].append(s)
        else:
            adj[s].append(d)
    seen = {source: 0}
    q = deque([source])
    while q:
        u = q.popleft()
        for v in adj[u]:
            if v not in seen:
                seen[v] = seen[u] + 1
                q.append(v)
    return seen


def closure(edges):
    adj = defaultdict(set)
    for s, d in edges:
        adj[s].add(d)
    pairs = set()
    for a in list(adj):
        stack = list(adj[a])
        seen = set()
        while stack:
            v = stack.pop()
            if v in seen:
                continue
            seen.add(v)
            stack.extend(adj[v])
        pairs |= {(a, v) for v in seen}
    return pairs
