"""Suffix arrays in linear time by grouping suffixes on their Lyndon prefixes."""

from __future__ import annotations

from itertools import accumulate


def suffix_array(text: list[int]) -> list[int]:
    """The starts of all suffixes of ``text`` in ascending order; its last symbol must be the only smallest one.

    Suffixes start out grouped by their first symbol. Groups are processed from
    the highest down. Each suffix of a group extends the nearest suffix before
    it that is still unprocessed, its previous smaller one: that one moves to a
    new group just above its old one, the higher the more extensions it gets.
    When all groups are done, every suffix is grouped by its longest Lyndon
    prefix. The order within groups then follows from one pass over the result,
    which names the next suffix of each group as it goes.
    """
    n = len(text)
    numbers = {symbol: i for i, symbol in enumerate(sorted(set(text)))}
    group = [numbers[symbol] for symbol in text]
    members: list[list[int]] = [[] for _ in numbers]
    for i, g in enumerate(group):
        members[g].append(i)
    below = list(range(-1, len(numbers) - 1))
    above = list(range(1, len(numbers) + 1))
    above[-1] = -1

    done = bytearray(n + 1)
    smaller = [-1] * n
    final: list[int] = []  # groups from the highest down
    g = len(numbers) - 1
    while g >= 0:
        own = members[g]
        final.append(g)
        if len(own) == 1:  # most groups, in text that seldom repeats
            i = own[0]
            if group[i] != g:
                members[g] = []
            else:
                done[i] = 1
                j = i - 1
                while done[j] and j >= 0:
                    j = smaller[j]
                smaller[i] = j
                if j >= 0:
                    old, new = group[j], len(members)
                    up = above[old]
                    members.append([j])
                    below.append(old)
                    above.append(up)
                    above[old] = new
                    if up >= 0:
                        below[up] = new
                    group[j] = new
            g = below[g]
            continue
        members[g] = own = [i for i in own if group[i] == g]
        for i in own:
            done[i] = 1
        moves: dict[tuple[int, int], list[int]] = {}
        last, times = -1, 0
        for i in own:
            j = i - 1
            while done[j] and j >= 0:
                j = smaller[j]
            smaller[i] = j
            if j == last:
                times += 1
            else:
                if last >= 0:
                    moves.setdefault((group[last], times), []).append(last)
                last, times = j, 1
        if last >= 0:
            moves.setdefault((group[last], times), []).append(last)
        for old, times in sorted(moves, reverse=True) if len(moves) > 1 else moves:
            moved = moves[old, times]
            new, up = len(members), above[old]
            members.append(moved)
            below.append(old)
            above.append(up)
            above[old] = new
            if up >= 0:
                below[up] = new
            for i in moved:
                group[i] = new
        g = below[g]

    final.reverse()
    free = [0] * len(members)
    for g, start in zip(final, accumulate((len(members[g]) for g in final), initial=0)):
        free[g] = start
    order = [0] * n
    order[0] = n - 1
    placed = bytearray(n + 1)
    placed[n - 1] = 1
    for at in range(n):
        i = order[at] - 1
        while i >= 0 and not placed[i]:
            g = group[i]
            order[free[g]] = i
            free[g] += 1
            placed[i] = 1
            i = smaller[i]
    return order
