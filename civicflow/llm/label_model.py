"""A generative model of voters that are right only some of the time.

Each text has a hidden label.  Given it, voters vote with some accuracy, and
pairs of voters agree more or less often than two separate ones would.  The
model is fitted to how often each pattern of votes occurs, which is a small
table however many texts there are.  People's labels, where known, are one more
voter, who abstains elsewhere.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np

ROUNDS, STEPS = 200, 3
# Made-up observations spread over all patterns, so that no share is 0 or 1.
SMOOTHING = 1.0


class LabelModel:
    """The chance of label 1 for each pattern of votes.

    ``counts[v, a]`` says how many texts have the votes ``v``, the i-th voter
    being bit i, and the known label ``a``: 0, 1, or 2 for none.
    """

    def __init__(self, counts: np.ndarray):
        voters = int(np.log2(len(counts)))
        bits = np.arange(len(counts))[:, None] >> np.arange(voters) & 1
        pairs = [bits[:, i] * bits[:, j] for i, j in combinations(range(voters), 2)]
        alone = np.column_stack([bits, *pairs])
        # A state is a pattern with a label: its votes, their pairs, the label,
        # and the votes once more where the label is 1.
        states = np.array([[*alone[v], label, *(label * bits[v])] for label, v in product((0, 1), range(len(bits)))], float)
        seen = counts.sum()
        votes = bits.mean(axis=1)[:, None]
        chance = np.concatenate([np.full_like(votes, 0.02), np.full_like(votes, 0.98), 0.02 + 0.9 * (votes > 0)], axis=1)
        weights = np.zeros(states.shape[1])
        for _ in range(ROUNDS):
            share = np.concatenate([(counts * (1 - chance)).sum(axis=1), (counts * chance).sum(axis=1)])
            share = (share + SMOOTHING / len(share)) / (seen + SMOOTHING)
            for _ in range(STEPS):
                made = self.shares(states, weights)
                mean = made @ states
                spread = (states * made[:, None]).T @ states - np.outer(mean, mean)
                # The penalty keeps weights finite where a voter is never wrong.
                penalty = 1.0 / (seen + SMOOTHING)
                step = np.linalg.solve(spread + (penalty + 1e-9) * np.eye(len(mean)), share @ states - mean - penalty * weights)
                weights += step * min(1.0, 2.0 / max(np.abs(step).max(), 1e-9))
            known = [(counts[:, a] * chance[:, a]).sum() for a in (0, 1)]
            unknown = [(counts[:, a] * (1 - chance[:, a])).sum() for a in (0, 1)]
            self.labelled = np.array([(unknown[1] + 0.05) / (sum(unknown) + 1), (known[1] + 0.95) / (sum(known) + 1)])
            made = self.shares(states, weights).reshape(2, -1)
            given = np.stack([1 - self.labelled, self.labelled, np.ones(2)])
            one, zero = made[1][:, None] * given[:, 1], made[0][:, None] * given[:, 0]
            before, chance = chance, one / (one + zero)
            if np.abs(chance - before).max() < 1e-6:
                break
        self.chance = chance
        by_label = made / made.sum(axis=1, keepdims=True)
        self.accuracy = np.stack([by_label[1] @ bits, 1 - by_label[0] @ bits])

    @staticmethod
    def shares(states: np.ndarray, weights: np.ndarray) -> np.ndarray:
        height = states @ weights
        made = np.exp(height - height.max())
        return made / made.sum()
