"""Partial click sessions: how they are stored, and how clicks join them."""

from __future__ import annotations

from collections.abc import Iterable

# One row per user and span of time, written anew whenever the span gets clicks.
# ``since`` tells apart entries of a span that were begun separately; their clicks add up.
OUTPUT_SCHEMA = ("user_id bigint, span bigint, since bigint, "
                 "sessions array<struct<s: bigint, e: bigint, n: bigint, ads: array<string>>>")


def add_clicks(sessions: Iterable[tuple], clicks: Iterable[tuple[int, str]], gap: int) -> list[tuple]:
    """Add ``(time, ad)`` clicks, in any order, to sessions ``(start, end, clicks, ads)``.

    A click joins every session at most ``gap`` away from it, so one that falls
    between two sessions may make them one.
    """
    current = [(s, e, n, set(ads)) for s, e, n, ads in sessions]
    for at, ad in clicks:
        start, end, count, ads, apart = at, at, 1, {ad}, []
        for session in current:
            s, e, n, known = session
            if s - gap <= at <= e + gap:
                start, end, count = min(start, s), max(end, e), count + n
                small, ads = sorted((ads, known), key=len)
                ads |= small
            else:
                apart.append(session)
        current = [*apart, (start, end, count, ads)]
    return sorted((s, e, n, sorted(ads)) for s, e, n, ads in current)
