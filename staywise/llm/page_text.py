"""Main text of web pages, by a recurrent labeller of text blocks.

A page is cut into blocks: pieces of text between tags that start a new line.
Each block is described by its path of tags with their classes and ids, by its
words, both hashed, and by a few numbers. A small bidirectional LSTM reads the
whole sequence, so that a block's label depends on the blocks around it, and
the blocks that it labels as main text are joined.

The network learns from a bounded sample of those pages that mark their main
text by article or main elements. The sample is varied: these elements get
other usual names, and menus, notices, forms, sidebars and comments are put in
between, with texts of other pages. Where few pages are marked, composed ones
are added, so that a table without any can be read too.

Nulls and odd rows: a null page counts as empty and has the empty text, as has
a page without main text; repeated rows are labelled each; an empty table gives
an empty result.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.llm.toxicity import WordHashes

# Pages that the labeller is fitted on at most, chosen by a hash of their id.
TRAINING_PAGES = 300
# With fewer marked pages than this, composed ones are added.
LEAST_PAGES = 150
MARKED = r"(?i)<(article|main)[\s/>]"

# Elements that have no main text are matched as a whole. Where the end tag of a title, drawing or template
# is missing, the page goes on after its start tag. Only the title has text in a head, which needs no end tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style)(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<svg(?=[\s/>])[^>]*/>|<(?P<hidden>svg|noscript|template)(?=[\s/>])[^>]*>(?:.*?</(?P=hidden)\s*>)?"
    r"|<title(?=[\s/>])[^>]*>(?:.*?</title\s*>|[^<]*)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
# Elements that don't start a new block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Parts of pages that are no main text, by element and by word in a class or id.
OTHER_PARTS = frozenset("nav aside footer header form button select textarea dialog menu".split())

WORD = re.compile(r"\w+")
PATH_SIZE, WORD_SIZE, NUMBERS = 96, 24, 6
INPUTS = PATH_SIZE + WORD_SIZE + NUMBERS
HIDDEN = 16
PASSES, BATCH, RATE = 10, 32, 0.01

MAIN_NAMES = ("article", "main", "div.post", "div.content", "div.entry-content", "section.story", "div.article-body",
              "div.text", "td.content", "div.main", "article.post", "div.post-body", "div.entry", "div.page", "section",
              "div", "div.body", "div")
OTHER_BLOCKS = (
    (("nav", "ul", "li"), True), (("div.menu", "ul", "li"), True), (("header.site-header", "div"), True),
    (("header",), False), (("aside.sidebar", "ul", "li"), True), (("aside", "p"), False), (("div.sidebar", "p"), False),
    (("footer", "p"), False), (("div.footer", "p"), True), (("div.ad",), False), (("div.advert", "p"), False),
    (("div.cookie-notice", "p"), False), (("div.banner", "p"), False), (("form.search", "p"), False),
    (("form.newsletter", "div"), False), (("section.comments", "div.comment", "p"), False),
    (("div.comments", "ul", "li", "p"), False), (("div.reader-comments", "p"), False), (("div.related", "ul", "li"), True),
    (("div.share", "ul", "li"), True), (("div.breadcrumb",), True), (("div.popup", "p"), False), (("div.promo", "p"), False),
)


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    linked: int  # characters inside links


def blocks(page: str) -> list[Block]:
    """The text blocks of ``page``, in order, without scripts, styles, comments and the title."""
    found: list[Block] = []
    path: list[tuple[str, str]] = []  # name, and name with classes and id
    parts: list[str] = []
    linked = in_links = done = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(tuple(label for name, label in path if name not in INLINE), text, linked))
        parts.clear()
        linked = 0

    for match in MARKUP.finditer(page):
        if match.start() > done:
            parts.append(page[done:match.start()])
            linked += in_links and match.start() - done
        done = match.end()
        if match["name"] is None:
            continue
        name = match["name"].lower()
        if name == "br":
            parts.append(" ")
        if name not in INLINE:
            close()
        if match["end"]:
            places = [i for i, (open_name, _) in enumerate(path) if open_name == name]
            if places:
                del path[places[-1]:]
        elif name not in EMPTY and name != "head":
            if name == "p" and any(open_name == "p" for open_name, _ in path):
                del path[max(i for i, (open_name, _) in enumerate(path) if open_name == "p"):]
            given = match["attributes"]
            words = ".".join(" ".join(filter(None, names)) for names in NAMES.findall(given)) if "=" in given else ""
            path.append((name, f"{name}.{words.lower()}" if words else name))
        in_links = any(open_name == "a" for open_name, _ in path)
    parts.append(page[done:])
    close()
    return found


def describe(sequence: list[Block], hashes: dict[str, int]) -> np.ndarray:
    """One row of inputs for each block."""
    rows = np.zeros((len(sequence), INPUTS), dtype=np.float32)
    for i, block in enumerate(sequence):
        for label in set(block.path):
            name, _, words = label.partition(".")
            rows[i, hashes[f"<{name}>"] % PATH_SIZE] = 1
            for word in WORD.findall(words.replace("_", " ")):
                rows[i, hashes[f".{word}"] % PATH_SIZE] = 1
    words = [WORD.findall(block.text) for block in sequence]
    owner = np.repeat(np.arange(len(words)), list(map(len, words)))
    kinds = np.array([hashes[word] % WORD_SIZE for part in words for word in part], dtype=np.int64)
    counts = np.bincount(owner * WORD_SIZE + kinds, minlength=len(words) * WORD_SIZE).reshape(-1, WORD_SIZE)
    rows[:, PATH_SIZE:PATH_SIZE + WORD_SIZE] = np.log1p(counts) / 4
    sizes = np.array([len(block.text) for block in sequence], dtype=float)
    linked = np.array([block.linked for block in sequence], dtype=float)
    stops = np.array([block.text.count(".") + block.text.count(",") for block in sequence], dtype=float)
    place = np.linspace(0, 1, len(sequence))
    rows[:, -NUMBERS:] = np.stack(
        [np.log1p(sizes) / 5, np.minimum(linked / sizes, 1), np.minimum(20 * stops / sizes, 2), place, sizes < 30,
         sizes / sizes.max()], axis=1)
    return rows


class Labeller:
    """Bidirectional LSTM with one probability for each block."""

    def __init__(self) -> None:
        random = np.random.default_rng(11)
        self.weights = []
        for _ in range(2):
            bias = np.zeros(4 * HIDDEN)
            bias[HIDDEN:2 * HIDDEN] = 1  # keeps the memory at first
            self.weights += [random.normal(0, 0.1, (INPUTS, 4 * HIDDEN)), random.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)), bias]
        self.weights += [random.normal(0, 0.2, 2 * HIDDEN), np.zeros(1)]

    @staticmethod
    def _read(
        inputs: np.ndarray, mask: np.ndarray, weights: list[np.ndarray], order: range, learning: bool
    ) -> tuple[np.ndarray, dict]:
        """States at every step of ``inputs`` (steps, pages, values); padding keeps the state at zero.

        Only learning needs what the gates did at each step.
        """
        given = inputs @ weights[0] + weights[2]
        state = memory = np.zeros((inputs.shape[1], HIDDEN))
        states, steps = np.zeros((*inputs.shape[:2], HIDDEN)), {}
        for t in order:
            gates = given[t] + state @ weights[1]
            opened = 1 / (1 + np.exp(-gates[:, :3 * HIDDEN]))
            new, keep, show = opened[:, :HIDDEN], opened[:, HIDDEN:2 * HIDDEN], opened[:, 2 * HIDDEN:]
            value = np.tanh(gates[:, 3 * HIDDEN:])
            before, came = memory, state
            memory = (keep * memory + new * value) * mask[t, :, None]
            state = show * np.tanh(memory) * mask[t, :, None]
            states[t] = state
            if learning:
                steps[t] = new, keep, show, value, before, memory, came
        return states, steps

    def _states(self, inputs: np.ndarray, mask: np.ndarray, learning: bool = False) -> tuple[np.ndarray, list[dict]]:
        ahead, first = self._read(inputs, mask, self.weights[:3], range(len(inputs)), learning)
        back, second = self._read(inputs, mask, self.weights[3:6], range(len(inputs) - 1, -1, -1), learning)
        return np.concatenate([ahead, back], axis=2), [first, second]

    def probabilities(self, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
        states, _ = self._states(inputs, mask)
        return 1 / (1 + np.exp(-(states @ self.weights[6] + self.weights[7])))

    def gradients(self, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss, by backpropagation through time."""
        states, steps = self._states(inputs, mask, learning=True)
        slope = (1 / (1 + np.exp(-(states @ self.weights[6] + self.weights[7]))) - labels) * mask / mask.sum()
        found: list[np.ndarray] = []
        for side, order in enumerate((range(len(inputs) - 1, -1, -1), range(len(inputs)))):
            _, recurrent, _ = self.weights[3 * side:3 * side + 3]
            out = self.weights[6][side * HIDDEN:(side + 1) * HIDDEN]
            gates = np.zeros((*inputs.shape[:2], 4 * HIDDEN))
            into_recurrent = np.zeros_like(recurrent)
            to_state = to_memory = np.zeros((inputs.shape[1], HIDDEN))
            for t in order:
                new, keep, show, value, before, memory, came = steps[side][t]
                to_state = (to_state + slope[t][:, None] * out) * mask[t, :, None]
                shown = np.tanh(memory)
                to_memory = (to_memory + to_state * show * (1 - shown**2)) * mask[t, :, None]
                gates[t] = np.concatenate([
                    to_memory * value * new * (1 - new), to_memory * before * keep * (1 - keep),
                    to_state * shown * show * (1 - show), to_memory * new * (1 - value**2)], axis=1)
                into_recurrent += came.T @ gates[t]
                to_state, to_memory = gates[t] @ recurrent.T, to_memory * keep
            found += [np.tensordot(inputs, gates, axes=([0, 1], [0, 1])), into_recurrent, gates.sum(axis=(0, 1))]
        return [*found, np.tensordot(slope, states, axes=([0, 1], [0, 1])), slope.sum(keepdims=True).reshape(1)]

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Adam over batches of (inputs, labels) of whole pages."""
        random, step = np.random.default_rng(13), 0
        first, second = ([np.zeros_like(x) for x in self.weights] for _ in range(2))
        for _ in range(PASSES):
            # Pages of similar length together, the batches in any order.
            order = sorted(random.permutation(len(pages)), key=lambda i: len(pages[i][0]))
            for start in random.permutation(range(0, len(order), BATCH)):
                chosen = [pages[i] for i in order[start:start + BATCH]]
                inputs, mask = padded([x for x, _ in chosen])
                labels = np.zeros(mask.shape)
                for i, (_, y) in enumerate(chosen):
                    labels[:len(y), i] = y
                step += 1
                for i, gradient in enumerate(self.gradients(inputs, mask, labels)):
                    first[i] = 0.9 * first[i] + 0.1 * gradient
                    second[i] = 0.99 * second[i] + 0.01 * gradient**2
                    self.weights[i] -= RATE * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Inputs (steps, pages, values) of pages of different lengths, and where they are no padding."""
    inputs = np.zeros((max(map(len, pages)), len(pages), INPUTS), dtype=np.float32)
    mask = np.zeros(inputs.shape[:2])
    for i, page in enumerate(pages):
        inputs[:len(page), i], mask[:len(page), i] = page, 1
    return inputs, mask


def composed_pages(number: int) -> list[str]:
    """Pages of invented words, with an article between the usual other parts."""
    random = np.random.default_rng(19)
    syllables = "an ba con de er fi go ha in ka lo men no or pa ri so ta un ve".split()
    words = ["".join(random.choice(syllables, random.integers(1, 5))) for _ in range(2000)]

    def line(least: int, most: int) -> str:
        return " ".join(random.choice(words, random.integers(least, most))).capitalize()

    def prose() -> str:
        return " ".join(f"{line(3, 12)}, {line(3, 12).lower()}." for _ in range(random.integers(1, 7)))

    def links() -> str:
        return "<ul>" + "".join(f"<li><a href='/'>{line(1, 4)}</a></li>" for _ in range(random.integers(2, 9))) + "</ul>"

    pages = []
    for _ in range(number):
        parts = [f"<h1>{line(2, 10)}</h1>"]
        for _ in range(random.integers(1, 12)):
            kind = random.integers(8)
            parts.append(f"<h2>{line(1, 7)}</h2>" if kind == 0 else f"<ul><li>{line(3, 15)}<li>{line(3, 15)}</ul>" if kind == 1
                         else f"<blockquote>{prose()}</blockquote>" if kind == 2 else f"<p>{prose()}</p>")
        before = random.choice([f"<nav>{links()}</nav>", f"<div class='menu'>{links()}</div>", f"<header>{line(1, 5)}</header>", ""])
        after = random.choice([f"<aside>{links()}</aside>", f"<div class='comments'><p>{prose()}</p></div>", ""])
        pages.append(f"<html><body>{before}<article>{''.join(parts)}</article>{after}<footer>{line(2, 9)}</footer></body></html>")
    return pages


def varied_pages(pages: list[str]) -> Iterator[tuple[list[Block], list[int]]]:
    """Labelled block sequences: each marked page as it is, and twice with other names and added parts."""
    random = np.random.default_rng(17)
    sequences = [x for x in map(blocks, pages) if x]
    texts = [block.text for sequence in sequences for block in sequence] or ["Text."]
    for sequence in sequences:
        main = [
            int(any(name.partition(".")[0] in ("article", "main") for name in block.path)
                and not any(name.partition(".")[0] in OTHER_PARTS for name in block.path))
            for block in sequence
        ]
        if not any(main):
            continue
        yield sequence, main
        names = {x.partition(".")[0] for block in sequence for x in block.path}
        marked = "article" if "article" in names else "main"
        for _ in range(2):
            name = MAIN_NAMES[random.integers(len(MAIN_NAMES))]
            pairs = [
                (block._replace(path=tuple(name if x.partition(".")[0] == marked else x for x in block.path)), label)
                for block, label in zip(sequence, main)
            ]
            for _ in range(random.integers(1, 6)):
                path, is_linked = OTHER_BLOCKS[random.integers(len(OTHER_BLOCKS))]
                place = random.integers(len(pairs) + 1)
                inside = (name,) if 0 < place < len(pairs) and pairs[place - 1][1] and pairs[place][1] else ()
                added = []
                for _ in range(random.integers(1, 5)):
                    text = texts[random.integers(len(texts))]
                    text = text[:random.integers(5, 40)] if is_linked else text
                    added.append((Block(("html", "body", *inside, *path), text, len(text) * is_linked), 0))
                pairs[place:place] = added
            yield [block for block, _ in pairs], [label for _, label in pairs]


def fit_labeller(pages: list[str]) -> Labeller:
    hashes, labeller = WordHashes(), Labeller()
    marked = sum(re.search(MARKED, page) is not None for page in pages)
    pages = pages + composed_pages(max(0, LEAST_PAGES - marked))
    labeller.fit([(describe(sequence, hashes), np.array(labels)) for sequence, labels in varied_pages(pages)])
    return labeller


# Blocks, with padding, that the network reads at a time.
BLOCKS_AT_ONCE = 1 << 14


def main_texts(pages: list[str], labeller: Labeller, hashes: dict[str, int]) -> list[str]:
    """The main text of each page; pages of similar length are read together, as far as BLOCKS_AT_ONCE allows."""
    sequences = list(map(blocks, pages))
    texts = [""] * len(pages)
    order = sorted((i for i, sequence in enumerate(sequences) if sequence), key=lambda i: len(sequences[i]))
    while order:
        # The longest page comes last, and the others are padded to its length.
        chosen = order[-max(1, BLOCKS_AT_ONCE // len(sequences[order[-1]])):]
        del order[-len(chosen):]
        chance = labeller.probabilities(*padded([describe(sequences[i], hashes) for i in chosen]))
        for column, i in enumerate(chosen):
            texts[i] = "\n".join(block.text for block, p in zip(sequences[i], chance[:, column]) if p >= 0.5)
    return texts


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every row of ``pages`` (page_id, url, html)."""
    # Only ids are ranked, as each task sends its share of the first ones to the driver.
    marked = pages.filter(F.col("html").rlike(MARKED))
    chosen = marked.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(TRAINING_PAGES)
    sample = marked.join(F.broadcast(chosen), "page_id", "left_semi").select("html").collect()
    labeller = fit_labeller(sorted(row["html"] for row in sample))
    shared = pages.sparkSession.sparkContext.broadcast(labeller)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            # Few pages at a time, as their blocks take more room than they do.
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                texts = main_texts([page or "" for page in part.column(2).to_pylist()], shared.value, hashes)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    return rows.mapInArrow(extract, "page_id long, url string, text string")


def page_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    texts = page_texts(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
