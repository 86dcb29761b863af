"""Front coding of sorted byte strings, and a k-way merge using a loser tree that tracks longest common prefixes (LCP).

Based on Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import Any

# (LCP length with the previous string, string, payload)
Entry = tuple[int, bytes, Any]

_EXHAUSTED: Entry = (-1, b"", None)


def common_prefix(first: bytes, second: bytes, known: int = 0) -> int:
    """Return the LCP length of two strings, assuming their first ``known`` bytes match."""
    end = min(len(first), len(second))
    difference = int.from_bytes(first[known:end]) ^ int.from_bytes(second[known:end])
    return end - (difference.bit_length() + 7) // 8


def front_encode(strings: Sequence[bytes]) -> tuple[list[int], bytes]:
    """Encode sorted strings as each one's LCP length with its predecessor and the concatenated remaining bytes."""
    lcps = list(map(common_prefix, [b"", *strings], strings))
    return lcps, b"".join(string[lcp:] for string, lcp in zip(strings, lcps))


def front_decode(
    lcps: Iterable[int], lengths: Iterable[int], tails: bytes, payloads: Iterable
) -> Iterator[Entry]:
    """Lazily decode the entries of a front-coded run."""
    string, start = b"", 0
    for lcp, length, payload in zip(lcps, lengths, payloads):
        end = start + length - lcp
        string = string[:lcp] + tails[start:end]
        start = end
        yield lcp, string, payload


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs into a single sorted run.

    Each tree node stores the run that lost there, and ``lcps`` holds that loser's LCP length with the winner. All
    losers on the path of the last emitted string lost to it, and its successor's LCP with it is also known. The longer
    LCP therefore wins without a string comparison, and a tie only compares the bytes after the common prefix.
    """
    if not runs:
        return
    lcps, strings, payloads = map(list, zip(*(next(run, _EXHAUSTED) for run in runs)))
    losers: list[int | None] = [None] * len(runs)

    def sift_up(winner: int) -> int | None:
        """Sift a run's head up the tree and return the winner. During initialization, stop at the first empty node."""
        node = (winner + len(runs)) // 2
        while node:
            opponent = losers[node]
            if opponent is None:
                losers[node] = winner
                return None
            if lcps[opponent] > lcps[winner]:
                winner, losers[node] = opponent, winner
            elif lcps[opponent] == lcps[winner] >= 0:
                lcp = common_prefix(strings[winner], strings[opponent], lcps[winner])
                if strings[opponent][lcp : lcp + 1] < strings[winner][lcp : lcp + 1]:
                    winner, losers[node] = opponent, winner
                lcps[losers[node]] = lcp
            node //= 2
        return winner

    *_, min_run = map(sift_up, range(len(runs)))
    while lcps[min_run] >= 0:
        yield lcps[min_run], strings[min_run], payloads[min_run]
        lcps[min_run], strings[min_run], payloads[min_run] = next(
            runs[min_run], _EXHAUSTED
        )
        min_run = sift_up(min_run)
