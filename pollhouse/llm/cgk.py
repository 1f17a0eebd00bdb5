"""The CGK embedding of edit distance into Hamming distance, with bit-sampling LSH.

At each step, a random walk over a string emits the current symbol, then advances or stays according
to a random bit indexed by step and symbol (Chakraborty, Goldenberg and Koucký, "Streaming Algorithms
for Embedding and Computing Edit Distance in the Low Distance Regime", 2016). After an edit, the walks
over two strings diverge until they resynchronize by chance, and then emit identical output. A key
built from a few sampled coordinates is therefore much more likely to collide for similar strings.
"""

import numpy as np

# A walk takes two steps per symbol on average.
STEPS_PER_SYMBOL = 2
WALKS_PER_ROUND = 8

_KEYS_PER_WALK = 32
_COORDINATES_PER_KEY = 5
_PADDING = 0


def draw_random_bits(rng: np.random.Generator, n_steps: int) -> np.ndarray:
    """Draw eight random bits per step and symbol; bit `w` determines whether walk `w` advances."""
    return rng.integers(0, 256, (n_steps, 256), np.uint8)


def embed(strings: np.ndarray, random_bits: np.ndarray) -> np.ndarray:
    """Embed the zero-padded rows of `strings` with eight walks, indexed by (step, string, walk)."""
    padded = np.pad(strings, [(0, 0), (0, 1)], constant_values=_PADDING)
    moves = np.unpackbits(random_bits[:, None, :], axis=1, bitorder="little")
    moves[:, :, _PADDING] = 0
    walk_offsets = 256 * np.arange(WALKS_PER_ROUND)
    positions = np.repeat(
        np.arange(len(padded))[:, None] * padded.shape[1], WALKS_PER_ROUND, axis=1
    )
    embeddings = np.empty((len(random_bits), *positions.shape), np.uint8)
    for symbols, step_moves in zip(embeddings, moves):
        padded.take(positions, out=symbols)
        positions += step_moves.take(walk_offsets + symbols)
    return embeddings


def compute_window_keys(
    strings: np.ndarray, lengths: np.ndarray, round_number: int
) -> np.ndarray:
    """Compute one round of LSH keys per string, sampling coordinates from its full embedding."""
    shape = (_COORDINATES_PER_KEY, _KEYS_PER_WALK, 1, WALKS_PER_ROUND)
    fractions = np.random.default_rng([0, round_number]).random(shape)
    random_bits = draw_random_bits(
        np.random.default_rng([1, round_number]), STEPS_PER_SYMBOL * lengths.max()
    )
    embeddings = embed(strings, random_bits)
    keys = np.zeros((_KEYS_PER_WALK, len(strings), WALKS_PER_ROUND), np.int64)
    for fraction in fractions:
        coordinates = (fraction * STEPS_PER_SYMBOL * lengths[:, None]).astype(np.int64)
        keys = keys << 8 | np.take_along_axis(embeddings, coordinates, axis=0)
    return keys.transpose(1, 0, 2).reshape(len(strings), -1)


class PieceHasher:
    """Hash short strings with one walk and one sampled key, using one table lookup per symbol.

    The state stores the walk's step in its second byte and the running hash in the higher bytes.
    The hash is the sum of one random value per sampled coordinate and the symbol emitted there.
    """

    def __init__(self, repetition: int, length: int, n_coordinates: int):
        rng = np.random.default_rng([2, repetition])
        n_steps = STEPS_PER_SYMBOL * length
        self.coins = draw_random_bits(rng, n_steps)
        self.coordinates = rng.choice(n_steps, n_coordinates, replace=False)
        self._table = np.zeros((n_steps + 1, 256), np.int64)
        self._table[self.coordinates] = (
            rng.integers(1 << 48, size=(n_coordinates, 256)) << 16
        )
        for step in reversed(range(n_steps)):
            stay_mask = self.coins[step] & 1 == 0
            self._table[step] += (1 << 8) + stay_mask * self._table[step + 1]

    def keys(self, columns: np.ndarray, prefix_lengths: list[int]) -> list[np.ndarray]:
        """Return the hash keys of each column's prefixes. `prefix_lengths` must be ascending."""
        state, table_indices = np.zeros((2, columns.shape[1]), np.int64)
        keys = []
        for length, symbols in enumerate(columns[: prefix_lengths[-1]], 1):
            np.bitwise_and(state, 0xFF00, out=table_indices)
            table_indices |= symbols
            state += self._table.take(table_indices, mode="wrap")
            if length in prefix_lengths:
                keys.append((state >> 16) + length)
        return keys
