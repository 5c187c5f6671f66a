"""Extract the main text of web pages with a recurrent block labeller.

A page is a sequence of text blocks.  A bidirectional LSTM, in numpy, reads
for every block the elements around it and its hashed words, and says from
the whole page whether the block belongs to the article.

No labels are needed: the network learns from pages whose elements say what
they hold, such as ``nav`` or ``class="cookie-notice"``.  Training pages are
varied: blocks of every kind of boilerplate are inserted, article elements
take other usual names, and on some pages no element tells anything, so that
lengths, words and neighbours must.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.arrow import utf8, with_computed
from reelhouse.llm.blocks import page_blocks
from reelhouse.llm.hashing import words, xxh64

#: Elements and name words that mark menus, headers, footers, sidebars, notices, adverts, forms and reader comments.
BOILERPLATE = frozenset("""nav header footer aside form menu dialog fieldset
.ad .ads .advert .advertisement .alert .banner .breadcrumb .breadcrumbs .comment .comments .complementary .consent
.contentinfo .cookie .cookies .disclaimer .discussion .footer .form .gdpr .header .login .masthead .menu .modal .nav
.navbar .navigation .newsletter .notice .pagination .popup .privacy .promo .promoted .related .replies .reply .respond
.search .share .sharing .sidebar .signup .skip .social .sponsor .sponsored .subscribe .tags .toolbar .topbar .widget""".split())
#: Other usual names of the element that holds an article.
ARTICLE = (("main",), ("div", ".content"), ("div", ".article"), ("div", ".post"), ("div", ".entry", ".content"),
           ("section", ".story"), ("div", ".main"), ("div", ".article", ".body"), ("div", ".page"))

UNNAMED = 0.25  # share of training pages whose elements don't tell what they hold
PATH, WORDS, HIDDEN = 512, 64, 16
INPUTS = PATH + WORDS + 3
PAGES_AT_ONCE = 256
BLOCKS_AT_ONCE = 1 << 13  # blocks whose inputs are held at the same time
STEPS_AT_ONCE = 1 << 15  # blocks, filling included, of pages that are read side by side

_places: dict[tuple, np.ndarray] = {}


def _path_places(path: tuple) -> np.ndarray:
    """Input places of the elements of a path and of its innermost element."""
    if path not in _places:
        if len(_places) > 100_000:
            _places.clear()
        names = {name for element in path for name in element} | ({"<" + path[-1][0]} if path else set())
        raw = [n.encode() for n in sorted(names)]
        ends = np.cumsum([0] + [len(r) for r in raw])
        _places[path] = (xxh64(np.frombuffer(b"".join(raw), np.uint8), ends[:-1], ends[1:], 1) % np.uint64(PATH)).astype(np.int64)
    return _places[path]


def block_inputs(blocks: list[tuple[tuple, str]]) -> np.ndarray:
    """One row per block: elements, word counts scaled to length 1, and the block's size."""
    out = np.zeros((len(blocks), INPUTS), np.float32)
    places = [_path_places(path) for path, _ in blocks]
    out[np.repeat(np.arange(len(blocks)), [len(p) for p in places]), np.concatenate(places)] = 1
    plain, first, last, of_text = words(*utf8(pa.array([text for _, text in blocks])))
    number = np.diff(of_text)
    place = (xxh64(plain, first, last, 2) % np.uint64(WORDS)).astype(np.int64)
    bag = np.bincount(np.repeat(np.arange(len(blocks)), number) * WORDS + place, minlength=len(blocks) * WORDS)
    bag = bag.reshape(-1, WORDS).astype(np.float32)
    out[:, PATH:PATH + WORDS] = bag / np.maximum(np.linalg.norm(bag, axis=1, keepdims=True), 1)
    out[:, -3] = np.log1p(number) / 5
    out[:, -2] = number < 8
    out[:, -1] = 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class BlockLabeller:
    """Bidirectional LSTM with one output per block.

    ``weights`` holds, per direction, the input and recurrent matrices (gates
    in, forget, out, new value), and the output vector.
    """

    def __init__(self, seed: int = 42) -> None:
        rng = np.random.default_rng(seed)
        self.weights = [rng.normal(0, s, size).astype(np.float32) for s, size in
                        2 * [(0.1, (INPUTS, 4 * HIDDEN)), (0.2, (HIDDEN, 4 * HIDDEN))] + [(0.2, (2 * HIDDEN + 1,))]]

    def _direction(self, x: np.ndarray, recurrent: np.ndarray, real: np.ndarray, learning: bool) -> tuple[np.ndarray, list]:
        """States after every step, and for ``learning`` what led to them; filling leaves the state as it is."""
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states, kept = np.empty((len(x), x.shape[1], HIDDEN), np.float32), []
        for t in range(len(x)):
            z = x[t] + h @ recurrent
            gates, new = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
            i, f, o = np.split(gates, 3, axis=1)
            c_next = np.where(real[t], f * c + i * new, c)
            squashed = np.tanh(c_next)
            if learning:
                kept.append((h, c, i, f, o, new, squashed))
            h, c = np.where(real[t], o * squashed, h), c_next
            states[t] = h
        return states, kept

    def _forward(self, ahead: np.ndarray, back: np.ndarray, real: np.ndarray, learning: bool = False) -> tuple[np.ndarray, list]:
        """Probabilities from the inputs times the weights of each direction, both in page order."""
        _, u1, _, u2, out = self.weights
        ahead, kept1 = self._direction(ahead, u1, real, learning)
        back, kept2 = self._direction(back[::-1], u2, real[::-1], learning)
        both = np.concatenate([ahead, back[::-1], np.ones((*ahead.shape[:2], 1), np.float32)], axis=2)
        return _sigmoid(both @ out), [both, kept1, kept2]

    @staticmethod
    def _steps(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Step and page of every block, pages laid side by side, and which steps are real."""
        step = np.concatenate([np.arange(n) for n in lengths]) if len(lengths) else np.zeros(0, np.int64)
        real = np.arange(lengths.max(initial=0))[:, None] < lengths
        return step, np.repeat(np.arange(len(lengths)), lengths), real[:, :, None]

    def label(self, pages: list[list[tuple[tuple, str]]]) -> np.ndarray:
        """Probability that each block belongs to the article, for the blocks of pages one after another.

        The wide inputs are made and weighed a slice at a time, so a long page takes little more than its text.
        """
        flat = [block for page in pages for block in page]
        step, page, real = self._steps(np.array([len(p) for p in pages]))
        sides = [np.zeros((*real.shape[:2], 4 * HIDDEN), np.float32) for _ in range(2)]
        for begin in range(0, len(flat), BLOCKS_AT_ONCE):
            part = slice(begin, begin + BLOCKS_AT_ONCE)
            inputs = block_inputs(flat[part])
            for side, weights in zip(sides, self.weights[0:3:2]):
                side[step[part], page[part]] = inputs @ weights
        return self._forward(*sides, real)[0][step, page]

    def train(self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray, memory: list, rate: float) -> None:
        """One step of gradient descent (Adam) on the cross-entropy of one batch of pages."""
        step, page, real = self._steps(lengths)
        x = np.zeros((*real.shape[:2], INPUTS), np.float32)
        x[step, page] = inputs
        p, (both, kept1, kept2) = self._forward(x @ self.weights[0], x @ self.weights[2], real, learning=True)
        error = np.zeros_like(p)
        error[step, page] = (p[step, page] - labels) / len(labels)
        slopes = [None] * 5
        slopes[4] = np.einsum("tb,tbh->h", error, both)
        down = error[:, :, None] * self.weights[4][:-1]
        for place, kept, part, order in ((0, kept1, down[:, :, :HIDDEN], slice(None)), (2, kept2, down[::-1, :, HIDDEN:], slice(None, None, -1))):
            slopes[place], slopes[place + 1] = self._slopes(x[order], real[order], kept, part, self.weights[place + 1])
        memory[2] += 1
        for k, slope in enumerate(slopes):
            memory[0][k] = 0.9 * memory[0][k] + 0.1 * slope
            memory[1][k] = 0.99 * memory[1][k] + 0.01 * slope ** 2
            size = np.sqrt(memory[1][k] / (1 - 0.99 ** memory[2])) + 1e-8
            self.weights[k] = self.weights[k] - (rate * memory[0][k] / (1 - 0.9 ** memory[2]) / size).astype(np.float32)

    @staticmethod
    def _slopes(x: np.ndarray, real: np.ndarray, kept: list, down: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        dz = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
        dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
        slope = np.zeros_like(recurrent)
        for t in range(len(x) - 1, -1, -1):
            h, c, i, f, o, new, squashed = kept[t]
            dh = dh + down[t]
            dc_all = dc + dh * o * (1 - squashed ** 2)
            parts = (dc_all * new * i * (1 - i), dc_all * c * f * (1 - f), dh * squashed * o * (1 - o), dc_all * i * (1 - new ** 2))
            dz[t] = np.where(real[t], np.concatenate(parts, axis=1), 0)
            slope += h.T @ dz[t]
            dh = np.where(real[t], dz[t] @ recurrent.T, dh)
            dc = np.where(real[t], dc_all * f, dc)
        return np.einsum("tbi,tbz->iz", x, dz, optimize=True), slope


def _is_article(path: tuple) -> bool:
    return not any(name in BOILERPLATE for element in path for name in element)


def _plain_wrappers(blocks: list[tuple[tuple, str]]) -> list[tuple[tuple, str]]:
    """The blocks without telling names on elements around the whole page.

    Some pages stand in one large form, or their body says ``has-sidebar``; that
    says nothing about a block.  An element is such a wrapper if it holds nearly
    all text, or half of it and is a form.
    """
    held: dict[int, int] = {}
    for path, text in blocks:
        for element in path:
            held[id(element)] = held.get(id(element), 0) + len(text)
    total = sum(len(text) for _, text in blocks)
    known: dict[int, tuple] = {}

    def plain(element: tuple) -> tuple:
        if id(element) not in known:
            wraps = held[id(element)] >= total * (0.5 if element[0] in ("form", "body", "html") else 0.95)
            known[id(element)] = (tuple(n for n in element if n not in BOILERPLATE) or ("div",)) if wraps else element
        return known[id(element)]

    return [(tuple(plain(element) for element in path), text) for path, text in blocks]


def _side_by_side(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Pages with blocks in groups of like length, each with a bounded number of steps; a longer page stands alone."""
    order = np.argsort(lengths, kind="stable")
    some: list[int] = []
    for i in order[lengths[order] > 0]:
        if some and (len(some) == 32 or (len(some) + 1) * lengths[i] > STEPS_AT_ONCE):
            yield np.array(some)
            some = []
        some.append(i)
    if some:
        yield np.array(some)


def _varied(blocks: list[tuple[tuple, str]], texts: list[str], rng: np.random.Generator) -> list[tuple[tuple, str]]:
    """A training page with other names for its article and inserted boilerplate."""
    name = ARTICLE[rng.integers(len(ARTICLE))]
    if rng.random() < 0.5:
        blocks = [(tuple(name if e[0] == "article" else e for e in path), text) for path, text in blocks]
    kinds = sorted(BOILERPLATE)
    out = []
    for path, text in blocks:
        if rng.random() < 0.15:
            kind = kinds[rng.integers(len(kinds))]
            element = ("div", kind) if kind[0] == "." else (kind,)
            outer = path[:-1] if rng.random() < 0.5 else path[:2]
            for _ in range(rng.integers(1, 4)):
                out.append(((*outer, element, ("p",)), texts[rng.integers(len(texts))]))
        out.append((path, text))
    return out


def _unnamed(blocks: list[tuple[tuple, str]], rng: np.random.Generator) -> list[tuple[tuple, str]]:
    """A training page whose elements say nothing: plain ones, table cells or names never seen before."""
    others: dict[tuple, tuple] = {}

    def other(element: tuple) -> tuple:
        if element not in others:
            told = element[0] in ("article", "main", "section") or any(n in BOILERPLATE or n[0] == "." for n in element)
            name = (("div",), ("td",), ("div", f".{rng.integers(1 << 30)}"))[rng.integers(3)]
            others[element] = name if told else element
        return others[element]

    return [(tuple(other(element) for element in path), text) for path, text in blocks]


def fit_block_labeller(pages: DataFrame, key: str, html: str, sample: int = 400, epochs: int = 12, seed: int = 42) -> BlockLabeller:
    """Train on about ``sample`` pages, chosen by a hash of ``key``; null pages teach nothing."""
    known = pages.where(F.col(html).isNotNull())
    share = min(1.0, sample / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 20)) < share * (1 << 20))
    blocks = [b for b in (_plain_wrappers(page_blocks(r[0])) for r in drawn.select(html).sort(F.xxhash64(html)).collect()) if b]
    model, rng = BlockLabeller(seed), np.random.default_rng(seed)
    texts = [text for page in blocks for _, text in page]
    memory = [[np.zeros_like(w) for w in model.weights], [np.zeros_like(w) for w in model.weights], 0]
    for epoch in range(epochs):
        order = rng.permutation(len(blocks))
        for begin in range(0, len(order), 16):
            chosen = [blocks[i] for i in order[begin:begin + 16]]
            silent = rng.random(len(chosen)) < UNNAMED
            told = [page if s else _varied(page, texts, rng) for page, s in zip(chosen, silent)]
            labels = np.array([_is_article(path) for page in told for path, _ in page], np.float32)
            batch = [_unnamed(page, rng) if s else page for page, s in zip(told, silent)]
            flat = [block for page in batch for block in page]
            inputs = block_inputs(flat)
            inputs[rng.random(len(flat)) < 0.05, :PATH] = 0  # elements hidden
            model.train(inputs, np.array([len(page) for page in batch]), labels, memory, 0.02 if epoch < epochs // 2 else 0.005)
    return model


def extract_main_text(pages: DataFrame, html: str, model: BlockLabeller, keep: list[str] | None = None) -> DataFrame:
    """Add ``text``, the article's blocks joined by empty lines, and ``n_chars``, its code points.

    A page that is null, empty or without an article gives an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> dict:
        found: list[str] = []
        for begin in range(0, len(column), PAGES_AT_ONCE):
            batch = [_plain_wrappers(page_blocks(page.as_py() or "")) for page in column[begin:begin + PAGES_AT_ONCE]]
            lengths = np.array([len(page) for page in batch])
            texts = [""] * len(batch)
            for some in _side_by_side(lengths):
                article = shared.value.label([batch[i] for i in some]) >= 0.5
                at = 0
                for i in some:
                    texts[i] = "\n\n".join(t for (_, t), a in zip(batch[i], article[at:at + lengths[i]]) if a)
                    at += lengths[i]
            found += texts
        return {"text": found, "n_chars": [len(t) for t in found]}

    return with_computed(pages, html, "text string, n_chars long", compute, keep)
