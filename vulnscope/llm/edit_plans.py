"""The cheapest edits that give a conversation the form (system? (user assistant)+)?."""

from __future__ import annotations

# What an edit costs, by its letter. Rows that stay although their text breaks off cost more.
KEEP, RENAME, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, RENAME: 1, DELETE: 2, INSERT: 5}
BROKEN_OFF = 5

SOUND, UNFINISHED, UNWANTED = 0, 1, 2  # kinds of rows; unwanted ones must go

# Places in the form: at the start, after a system turn, after the user's, after the assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
#: The turn that can be made or added at each place, and where it leads.
NEXT = {START: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}
ROLES = {"u": "user", "a": "assistant"}

_MODULUS, _BASE = (1 << 61) - 1, 0x1F3D5B79A7C2E4


class EditTree:
    """Sequences of edits that share their beginnings: each is a node linked to the one before.

    A node knows its ancestors 1, 2, 4, ... steps back and a rolling hash of its whole sequence, so
    two sequences are compared by searching for their longest common beginning. Equal hashes are
    verified letter by letter until both sequences meet in one node.
    """

    def __init__(self):
        self.letters, self.depths, self.hashes = [""], [0], [0]
        self.back: list[list[int]] = [[0]]

    def add(self, node: int, letter: str) -> int:
        depth, back = self.depths[node] + 1, [node]
        while 2 << len(back) - 1 <= depth:
            back.append(self.back[back[-1]][len(back) - 1])
        self.letters.append(letter)
        self.depths.append(depth)
        self.hashes.append((self.hashes[node] * _BASE + ord(letter)) % _MODULUS)
        self.back.append(back)
        return len(self.letters) - 1

    def _cut(self, node: int, depth: int) -> int:
        while self.depths[node] > depth:
            node = self.back[node][(self.depths[node] - depth).bit_length() - 1]
        return node

    def same(self, a: int, b: int) -> bool:
        if self.hashes[a] != self.hashes[b] or self.depths[a] != self.depths[b]:
            return False
        while a != b:
            if self.letters[a] != self.letters[b]:
                return False
            a, b = self.back[a][0], self.back[b][0]
        return True

    def fork(self, a: int, b: int) -> tuple[int, int]:
        """The nodes where two sequences first differ, or twice the end of the shorter one."""
        depth = min(self.depths[a], self.depths[b])
        a, b = self._cut(a, depth), self._cut(b, depth)
        if self.same(a, b):
            return a, a
        for k in reversed(range(len(self.back[a]))):
            if k < len(self.back[a]) and not self.same(self.back[a][k], self.back[b][k]):
                a, b = self.back[a][k], self.back[b][k]
        return a, b

    def before(self, a: int, b: int) -> bool:
        """Whether sequence ``a`` comes before ``b`` in the order of ASCII text."""
        x, y = self.fork(a, b)
        return self.letters[x] < self.letters[y] if x != y else self.depths[a] < self.depths[b]

    def text(self, node: int, above: int = 0) -> str:
        """The letters that lead from node ``above`` to ``node``."""
        letters = []
        while node != above:
            letters.append(self.letters[node])
            node = self.back[node][0]
        return "".join(reversed(letters))


class EditPlanner:
    """Finds the cheapest edits row by row; of equally cheap ones those that come first as text.

    Only the best sequence for each place in the form is followed. What all of them begin with is
    written out from time to time, so memory stays small however long a conversation is, unless its
    best sequences differ from the start on.
    """

    def __init__(self, nodes: int = 20_000):
        self.tree, self.decided = EditTree(), []
        self.least_nodes = self.nodes = nodes
        self.best: dict[int, tuple[int, int]] = self._with_inserts({START: (0, 0)})  # cost and sequence

    def _offer(self, best: dict, place: int, cost: int, node: int, letter: str) -> bool:
        old = best.get(place)
        if old is not None and old[0] < cost:
            return False
        new = self.tree.add(node, letter)
        if old is not None and old[0] == cost and not self.tree.before(new, old[1]):
            return False
        best[place] = (cost, new)
        return True

    def _with_inserts(self, best: dict) -> dict:
        waiting = sorted(best, key=lambda place: best[place][0])
        while waiting:
            place = waiting.pop(0)
            cost, node = best[place]
            if self._offer(best, NEXT[place][1], cost + COSTS[INSERT], node, INSERT):
                waiting.append(NEXT[place][1])
        return best

    def add(self, role: str, kind: int) -> None:
        """Take in the next row: the first letter of its role, and its kind."""
        best: dict[int, tuple[int, int]] = {}
        for place, (cost, node) in self.best.items():
            self._offer(best, place, cost + COSTS[DELETE], node, DELETE)
            if kind == UNWANTED:
                continue
            cost += BROKEN_OFF * (kind == UNFINISHED)
            wanted, to = NEXT[place]
            if role == wanted:
                self._offer(best, to, cost + COSTS[KEEP], node, KEEP)
            else:
                self._offer(best, to, cost + COSTS[RENAME], node, RENAME)
                if role == "s" and place == START:
                    self._offer(best, SYSTEM, cost + COSTS[KEEP], node, KEEP)
        self.best = self._with_inserts(best)
        if len(self.tree.letters) > self.nodes:
            self._write_out()

    def _write_out(self) -> None:
        """Keep what the sequences have in common as text and the rest in a new tree."""
        tree, ends = self.tree, [node for _, node in self.best.values()]
        common = ends[0]
        for node in ends[1:]:
            x, y = tree.fork(common, node)
            common = x if x == y else tree.back[x][0]
        self.decided.append(tree.text(common))
        depth, self.tree, known = tree.depths[common], EditTree(), {}
        for place, (cost, node) in self.best.items():
            new = 0
            for letter in tree.text(node, tree._cut(node, depth)):
                if (new, letter) not in known:
                    known[new, letter] = self.tree.add(new, letter)
                new = known[new, letter]
            self.best[place] = (cost, new)
        self.nodes = max(self.least_nodes, 2 * len(self.tree.letters))

    def finish(self) -> tuple[int, str]:
        """The total cost and the letters of all edits."""
        (cost, node), *others = [self.best[place] for place in ENDS if place in self.best]
        for c, n in others:
            if c < cost or c == cost and self.tree.before(n, node):
                cost, node = c, n
        return cost, "".join(self.decided) + self.tree.text(node)
