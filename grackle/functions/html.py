"""Reading page HTML: the one step that runs Python on executors.

A page's HTML is read as strict XML with the standard library's expat
parser.  Every ``&`` is escaped first, so entities stay literal text, and no
DTD or external entity is ever loaded.  Spark's own ``xpath`` functions fail
the whole job on the first malformed page, and a regular expression cannot
follow element nesting, hence this small helper.  It is applied per Arrow
batch by :func:`hrefs_batches`, so rows cross into Python in columnar
batches, never one at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle

CONTAINER_TAG = "div"
CONTAINER_ID = "bodycontent"


def container_hrefs(
    html: str, tag: str = CONTAINER_TAG, container_id: str = CONTAINER_ID, text: list[str] | None = None
) -> list[str] | None:
    """Return the hrefs inside the container elements, or None if malformed.

    A container is an element named ``tag`` (any case) whose attribute named
    exactly ``id`` equals ``container_id`` ignoring case.  Inside it, every
    element named ``a`` (any case) at any depth contributes the value of its
    attribute named exactly ``href``; later containers count too.

    If a list is given as ``text``, the character data inside the containers
    is added to it, with a blank for each tag or comment.
    """
    found: list[str] = []
    depth = 0
    tag_l = tag.lower()
    cid_l = container_id.lower()

    def start(name, attrs):
        nonlocal depth
        if depth == 0:
            if name.lower() == tag_l:
                value = attrs.get("id")
                if value is not None and value.lower() == cid_l:
                    depth = 1
            return
        depth += 1
        if name.lower() == "a":
            href = attrs.get("href")
            if href is not None:
                found.append(href)

    def end(_name):
        nonlocal depth
        if depth > 0:
            depth -= 1

    parser = expat.ParserCreate(encoding="UTF-8")
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.SetParamEntityParsing(expat.XML_PARAM_ENTITY_PARSING_NEVER)
    if text is not None:

        def started(name, attrs):
            text.append(" ")
            start(name, attrs)

        def ended(name):
            text.append(" ")
            end(name)

        parser.StartElementHandler = started
        parser.EndElementHandler = ended
        parser.CharacterDataHandler = lambda data: text.append(data) if depth else None
        parser.CommentHandler = lambda _data: text.append(" ")
    try:
        parser.Parse(html.replace("&", "&amp;").encode("utf-8", "strict"), True)
    except (expat.ExpatError, UnicodeEncodeError, ValueError):
        return None
    return found


class _LenientLinks(HTMLParser):
    """Collects hrefs inside one element kind, tolerating any HTML."""

    def __init__(self, tag: str):
        super().__init__(convert_charrefs=True)
        self.tag = tag.lower()
        self.depth = 0
        self.found: list[str] = []

    def handle_starttag(self, name, attrs):
        if name == self.tag:
            self.depth += 1
        elif self.depth > 0 and name == "a":
            for key, value in attrs:
                if key == "href" and value is not None:
                    self.found.append(value)
                    break

    def handle_endtag(self, name):
        if name == self.tag and self.depth > 0:
            self.depth -= 1


def element_hrefs_lenient(html: str | None, tag: str = "nav") -> list[str]:
    """hrefs of anchors inside every ``tag`` element, read as lenient HTML."""
    if not html:
        return []
    parser = _LenientLinks(tag)
    parser.feed(html)
    parser.close()
    return parser.found


#: Pages that are read at a time; an Arrow batch holds thousands, which would all stand in memory as Python strings.
PAGES = 100


def text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """:func:`hrefs_batches` that also adds the containers' ``text`` (null where a page is not read)."""
    return hrefs_batches(batches, with_text=True)


def hrefs_batches(batches: Iterator[pa.RecordBatch], with_text: bool = False) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: adds ``well_formed`` and ``hrefs``, drops ``html``.

    All other columns pass through unchanged.  When the batch has an
    ``eligible`` column, rows where it is false are not read: their
    ``well_formed`` is null and their ``hrefs`` empty.
    """
    out_type = pa.list_(pa.string())
    for batch in (whole.slice(at, PAGES) for whole in batches for at in range(0, whole.num_rows, PAGES)):
        htmls = batch.column("html").to_pylist()
        if "eligible" in batch.schema.names:
            eligible = batch.column("eligible").to_pylist()
        else:
            eligible = [True] * len(htmls)
        flags = []
        lists = []
        texts = []
        for html, ok in zip(htmls, eligible):
            if not ok:
                flags.append(None)
                lists.append([])
                texts.append(None)
                continue
            parts: list[str] | None = [] if with_text else None
            links = container_hrefs(html, text=parts) if html is not None else None
            texts.append("".join(parts) if with_text and links is not None else None)
            flags.append(links is not None)
            lists.append(links if links is not None else [])
        names = [n for n in batch.schema.names if n != "html"]
        arrays = [batch.column(n) for n in names]
        yield pa.RecordBatch.from_arrays(
            arrays + [pa.array(flags, pa.bool_()), pa.array(lists, out_type)] + [pa.array(texts, pa.string())] * with_text,
            names=names + ["well_formed", "hrefs"] + ["text"] * with_text,
        )


def nav_hrefs_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: (page_id, url, html) -> (page_id, url, hrefs)."""
    out_type = pa.list_(pa.string())
    for batch in batches:
        lists = [element_hrefs_lenient(h) for h in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(lists, out_type)],
            names=["page_id", "url", "hrefs"],
        )


# Executors need not have this package installed: the batch functions are
# shipped with the job, by value.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))
