"""The operators' results by plain loops over all rows, for comparison."""

from __future__ import annotations

import hashlib
import math
import re

import xxhash

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def judge(url, rules):
    """(host, path, rule, verdict) by trying every rule."""
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].translate(LOWER), found[2]) if found else ("", "")
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, max(fits)[3], max(fits)[2]) if fits else (host, path, None, "allow")


def windows_found(docs, items, size=13):
    """Per document (n_words, n_hit, item ids) by sliding every window over every text."""
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    windows = {}
    for item_id, text in items:
        w = words(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows.setdefault(tuple(w[i:i + size]), set()).add(str(item_id))
    lengths = {len(w) for w in windows}
    result = []
    for text in docs:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if (own := windows.get(tuple(w[i:i + n]))):
                    hit.update(range(i, i + n))
                    found |= own
        result.append((len(w), len(hit), sorted(found)))
    return result


def near_items(text, items, size=13):
    """Items of which 3 in 4 words of a window stand in the text, shifted by at most 4 against each other."""
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    doc, result = words(text), set()
    for item_id, item in items:
        w = words(item)
        n = min(size, len(w))
        for shift in range(-len(w) - 4, len(doc) + 1):
            there = [word in doc[max(0, i + shift):max(0, i + shift + 5)] for i, word in enumerate(w)]
            if n and any(sum(there[i:i + n]) >= n - n // 4 for i in range(len(w) - n + 1)):
                result.add(str(item_id))
    return sorted(result)


def fingerprint(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    runs = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(ids, prints, max_bits=4):
    """The smallest id that each row reaches over close fingerprints."""
    label = {p: min(i for i, q in zip(ids, prints) if q == p) for p in set(prints)}
    changed = True
    while changed:
        changed = False
        for p in label:
            low = min(label[q] for q in label if (p ^ q).bit_count() <= max_bits)
            changed |= low < label[p]
            label[p] = low
    return [label[p] for p in prints]


ASSIGN = re.compile(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)


def base_secrets(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text or "") if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 16]
    return [(("assign", "access", "hex")[k], a, b) for a, k, b in sorted(found)]


def neighbours(vectors, queries, k):
    """(query, rank, id, score) by scoring every pair."""
    usable = {i: [math.floor(64 * x) for x in v] for i, v in vectors
              if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    result = []
    for q in queries:
        if q in usable:
            scored = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items()
                            if i != q and len(v) == len(usable[q]))
            result += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return result
