"""Plain Python versions of the operators, written from their definitions."""

import hashlib
import re
from collections import defaultdict
from itertools import combinations

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def components(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def near_duplicate_groups(docs, link_percent=85):
    """{doc_id: (n_shingles, component_id)} by comparing all pairs that share a shingle."""
    sets = {d: shingle_set(t) for d, t in docs.items()}
    holders = defaultdict(list)
    for d, s in sets.items():
        for x in s:
            holders[x].append(d)
    pairs = {p for ids in holders.values() for p in combinations(sorted(ids), 2)}
    links = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= link_percent * len(sets[a] | sets[b])]
    label = components(docs, links)
    return {d: (len(sets[d]), label[d]) for d in docs}


def vector_links(vectors):
    """{vec_id: (n_links, component_id)} from the full matrix of cosines."""
    good = {i: np.array(v, float) for i, v in vectors.items()
            if v is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    ids = sorted(good)
    links = []
    if ids:
        x = np.stack([good[i] / np.linalg.norm(good[i]) for i in ids])
        a, b = np.nonzero(np.triu(x @ x.T >= 0.9, 1))
        links = [(ids[i], ids[j]) for i, j in zip(a, b)]
    label = components(vectors, links)
    count = defaultdict(int)
    for a, b in links:
        count[a] += 1
        count[b] += 1
    return {i: (count[i], label[i]) for i in vectors}


def known_secrets(text):
    """(start, rank, kind, end) of the known forms, sorted."""
    text = text or ""
    assign = re.compile(r"""((?a:(?i:password|passwd|secret|token|api_?key)))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    out = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    out += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(out)


def _luhn(digits):
    doubled = [int(c) * (2 if i % 2 else 1) for i, c in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def personal_data(text):
    """(kind, start, end) of personal data, by kind, then start."""
    text = text or ""
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and _luhn(digits):
            out.append(("card", *m.span()))
    out += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
            if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return out


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def chat_digests(turns):
    """(n_turns, turns_sha256, loss_chars, loss_sha256) of [(role, text)] in order."""
    loss = "".join(t or "" for r, t in turns if r == "assistant")
    return (len(turns), sha("".join(f"{r or ''}\n{t or ''}\n" for r, t in turns)), len(loss), sha(loss))
