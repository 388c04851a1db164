"""The cheapest edits that turn a conversation's turns into a legal order.

Turns come as one character each: the role's initial (x for any other role), in
upper case where the turn's text breaks off, or "-" for a turn that has to go. Legal
orders are an optional system turn, then user and assistant in turn, ending with the
assistant; or nothing at all.
"""

from __future__ import annotations

from functools import lru_cache

MUST_GO = "-"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
# Turns searched at once. A longer conversation is searched in sections from its end,
# so the time grows with its length.
SECTION = 48

# The state after each role, and the role that may follow each state besides a leading system turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}
_INITIAL = {USER: "u", ASSISTANT: "a"}


def _edits(turn: str, state: int) -> list[tuple[str, int, int, int]]:
    """What may be done at a turn, in the order of the edits' initials: (edit, cost, turns used, next state)."""
    out = [("D", DELETE, 1, state), ("I", INSERT, 0, NEXT[state])]
    if turn == MUST_GO:
        return out
    extra = TRUNCATED if turn.isupper() else 0
    if turn.lower() == _INITIAL[NEXT[state]]:
        out.append(("K", KEEP + extra, 1, NEXT[state]))
    elif turn.lower() == "s" and state == START:
        out.append(("K", KEEP + extra, 1, SYSTEM))
    out.append(("R", REROLE + extra, 1, NEXT[state]))
    return out


def _search_section(turns: str, after: dict[int, int]) -> dict[int, tuple[int, str, int]]:
    """For each state before the section: the least cost to the conversation's end, the edits here, and the state behind.

    Iterative deepening: depth-first search in the order of the edits' initials under
    a cost bound that rises to the least cost not yet ruled out. after holds the exact
    cost from each state behind the section, so the first path found is the cheapest,
    and of equally cheap ones the first in ASCII order. needed remembers for each place
    and state how much is known to be needed from there on: where a search failed, it
    is not repeated until the bound allows more.
    """
    least = [0] * (len(turns) + 1)
    least[-1] = min(after.values())
    for i in range(len(turns) - 1, -1, -1):
        extra = DELETE if turns[i] == MUST_GO else TRUNCATED if turns[i].isupper() else 0
        least[i] = least[i + 1] + extra
    needed: dict[tuple[int, int], int] = {}

    def known(i: int, state: int) -> int:
        return after[state] if i == len(turns) else needed.get((i, state), least[i])

    def search(i: int, state: int, budget: int) -> tuple[str, int] | None:
        if known(i, state) > budget:
            return None
        if i == len(turns):
            return "", state
        edits = _edits(turns[i], state)
        for edit, cost, used, following in edits:
            rest = search(i + used, following, budget - cost)
            if rest is not None:
                return edit + rest[0], rest[1]
        needed[i, state] = min(cost + known(i + used, following) for _, cost, used, following in edits)
        return None

    found = {}
    for state in NEXT:
        while (path := search(0, state, known(0, state))) is None:
            pass
        found[state] = (known(0, state), *path)
    return found


@lru_cache(maxsize=1 << 14)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """The least cost and its edits' initials: Delete, Insert, Keep, Rerole; of ties the first in ASCII order."""
    endings = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
    after = {state: INSERT * len(edits) for state, edits in endings.items()}
    sections = []
    for begin in range((max(len(turns) - 1, 0) // SECTION) * SECTION, -1, -SECTION):
        sections.append(_search_section(turns[begin : begin + SECTION], after))
        after = {state: cost for state, (cost, _, _) in sections[-1].items()}
    state, audit = START, []
    for section in reversed(sections):
        _, edits, state = section[state]
        audit.append(edits)
    return after[START], "".join(audit) + endings[state]


def state_after(state: int, edit: str, initial: str) -> int:
    """The state behind an edit; initial is that of a kept turn's role."""
    if edit == "D":
        return state
    return SYSTEM if edit == "K" and initial == "s" else NEXT[state]
