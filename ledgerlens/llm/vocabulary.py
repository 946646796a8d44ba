"""A sorted word list as a minimal acyclic transducer: words in, their place in the list out.

Words with common beginnings share states, and so do words with common endings, so that the
list takes little memory. Every arc knows how many words come before those that use it;
the sum along a word's path is its place in the sorted list.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


class Transducer:
    """Numbers the words it was built from, 0 for the first in byte order.

    ``arcs`` holds state * 256 + byte in rising order, ``targets`` and ``skipped`` the next
    state and the number of words passed over by each arc; ``final`` marks states that end a word.
    """

    def __init__(self, arcs: np.ndarray, targets: np.ndarray, skipped: np.ndarray, final: np.ndarray, root: int):
        self.arcs, self.targets, self.skipped, self.final, self.root = arcs, targets, skipped, final, root

    @classmethod
    def build(cls, words: Iterable[bytes]) -> Transducer:
        """From distinct words in byte order, keeping only the path of the latest word open."""
        known: dict[tuple, int] = {}
        sizes: list[int] = []
        # One open state for each byte of the latest word: whether a word ends here, and its arcs.
        path: list[list] = [[False]]
        latest = b""

        def close(depth: int) -> int:
            """Give the open states from ``depth`` on their numbers; states with equal endings are one."""
            number = -1
            for level in range(len(path) - 1, depth - 1, -1):
                state = tuple(path.pop())
                number = known.get(state, -1)
                if number < 0:
                    number = known[state] = len(sizes)
                    sizes.append(state[0] + sum(sizes[target] for _, target in state[1:]))
                if level > depth:
                    path[-1].append((latest[level - 1], number))
            return number

        for word in words:
            same = 0
            while same < len(latest) and same < len(word) and latest[same] == word[same]:
                same += 1
            if len(path) > same + 1:
                byte = latest[same]
                path[same].append((byte, close(same + 1)))
            path.extend([False] for _ in range(len(word) - same))
            path[-1][0] = True
            latest = word
        root = close(0)

        rows = []
        for state, number in known.items():
            before = int(state[0])
            for byte, target in state[1:]:
                rows.append((number * 256 + byte, target, before))
                before += sizes[target]
        table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 3)
        return cls(*np.ascontiguousarray(table.T), np.array([s[0] for s in known], dtype=bool), root)

    def places(self, words: list[bytes]) -> np.ndarray:
        """The place of each word in the list, -1 for others. All words move on one byte at a time."""
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        begins = np.cumsum(lengths) - lengths
        result = np.full(len(words), -1, dtype=np.int64)
        alive, states, passed = np.arange(len(words)), np.full(len(words), self.root), np.zeros(len(words), np.int64)
        step = 0
        while len(alive):
            ended = lengths[alive] == step
            accepted = ended & self.final[states]
            result[alive[accepted]] = passed[accepted]
            alive, states, passed = alive[~ended], states[~ended], passed[~ended]
            wanted = states * 256 + data[begins[alive] + step]
            arc = np.searchsorted(self.arcs, wanted)
            arc[arc == len(self.arcs)] = 0
            found = self.arcs[arc] == wanted if len(self.arcs) else np.zeros(len(alive), dtype=bool)
            alive, arc = alive[found], arc[found]
            states, passed = self.targets[arc], passed[found] + self.skipped[arc]
            step += 1
        return result
