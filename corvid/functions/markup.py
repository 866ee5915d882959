"""Links of HTML pages: a tokenizer that takes any markup as browsers do, and
addresses resolved as in RFC 3986."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from html.entities import html5

SPACE = " \t\n\f\r"
_SKIP = re.compile(r"[ \t\n\f/]*")
_NAME_END = re.compile(r"[ \t\n\f/>]")
_ATTRIBUTE = re.compile(r"[^ \t\n\f/>][^ \t\n\f/>=]*")
_EQUALS = re.compile(r"[ \t\n\f]*=[ \t\n\f]*")
_BARE = re.compile(r"[^ \t\n\f>]*")
_COMMENT = re.compile(r"<!--(?:-?>|.*?--!?>)", re.S)
_REFERENCE = re.compile(r"&(?:#[xX]?[0-9a-fA-F]+;?|([a-zA-Z][a-zA-Z0-9]*)(;?)(=?))")
_SCRIPT_MARK = re.compile(r"<!--|-->|<(/?)script(?=[ \t\n\f/>])", re.I)

# Elements whose content is text up to their end tag; the first two decode references.
RAW_ELEMENTS = {"title", "textarea", "script", "style", "xmp", "iframe", "noembed", "noframes"}


def attribute_text(value: str) -> str:
    """``value`` with character references decoded.  Names without a semicolon
    count only if nothing but the name follows, so that addresses stay whole."""
    def decoded(found: re.Match) -> str:
        name, closed, equals = found.groups()
        if name is None:
            return unescape(found[0])
        known = html5.get(name + closed) if closed or not equals else None
        return found[0] if known is None else known + equals
    return _REFERENCE.sub(decoded, value) if "&" in value else value


def _tag(page: str, at: int) -> tuple[str, dict[str, str], int] | None:
    """Name, attributes and end of the tag whose name starts at ``at``; None if
    the page ends within it."""
    end = _NAME_END.search(page, at)
    if not end:
        return None
    name, at, attributes = page[at:end.start()].lower(), end.start(), {}
    while (at := _SKIP.match(page, at).end()) < len(page):
        if page[at] == ">":
            return name, attributes, at + 1
        key = _ATTRIBUTE.match(page, at)
        at, value = key.end(), ""
        if equals := _EQUALS.match(page, at):
            at = equals.end()
            quote = page[at:at + 1]
            if quote and quote in "\"'":
                close = page.find(quote, at + 1)
                if close < 0:
                    return None
                value, at = page[at + 1:close], close + 1
            else:
                value = _BARE.match(page, at)[0]
                at += len(value)
        attributes.setdefault(key[0].lower(), value)
    return None


def _raw_end(page: str, name: str, at: int) -> int:
    """Where the end tag of a raw element starts, or the page ends."""
    if name != "script":
        found = re.compile(rf"</{name}(?=[ \t\n\f/>])", re.I).search(page, at)
        return found.start() if found else len(page)
    # A script within a comment within a script has an end tag of its own.
    comment = inner = False
    while found := _SCRIPT_MARK.search(page, at):
        at = found.end()
        if found[0] == "<!--":
            comment, at = True, at - 2
        elif found[0] == "-->":
            comment = inner = False
        elif found[1] and not inner:
            return found.start()
        else:
            inner = comment and not found[1]
    return len(page)


def tokens(page: str) -> Iterator[tuple[str, str, dict[str, str]]]:
    """The texts and tags of a page: ("text", text, {}), ("start", name,
    attributes) and ("end", name, {}).  Comments are left out."""
    page, at = page.replace("\r\n", "\n").replace("\r", "\n"), 0
    while at < len(page):
        mark = page.find("<", at)
        # A "<" before anything but a name or one of these is text.
        while mark >= 0 and not re.match(r"[a-zA-Z!?]|/.", page[mark + 1:mark + 3], re.S):
            mark = page.find("<", mark + 1)
        if mark != at:
            end = mark if mark >= 0 else len(page)
            yield "text", unescape(page[at:end]), {}
            at = end
            continue
        closing = page[at + 1] == "/"
        if page[at + 1 + closing].isascii() and page[at + 1 + closing].isalpha():
            tag = _tag(page, at + 1 + closing)
            if tag is None:
                return
            name, attributes, at = tag
            yield ("end", name, {}) if closing else ("start", name, attributes)
            if not closing and name in RAW_ELEMENTS:
                end = _raw_end(page, name, at)
                text = page[at:end]
                yield "text", unescape(text) if name in ("title", "textarea") else text, {}
                at = end
            elif not closing and name == "plaintext":
                yield "text", page[at:], {}
                return
        elif page.startswith("<!--", at):
            comment = _COMMENT.match(page, at)
            at = comment.end() if comment else len(page)
        else:
            end = page.find(">", at)
            at = end + 1 if end >= 0 else len(page)


_ADDRESS = re.compile(r"(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?", re.S)


def without_dots(path: str) -> str:
    """``path`` with its ``.`` and ``..`` segments carried out."""
    path, kept = re.sub(r"^(?:\.\.?/)+|^\.\.?$", "", path), []
    segments = re.findall(r"/[^/]*|[^/]+", path)
    for k, segment in enumerate(segments):
        if segment in ("/.", "/.."):
            if segment == "/.." and kept:
                kept.pop()
            if k == len(segments) - 1:
                kept.append("/")
        else:
            kept.append(segment)
    return "".join(kept)


def resolve(base: str | None, reference: str) -> str:
    """The address that ``reference`` stands for on the page ``base``; unchanged
    if ``base`` is no absolute address."""
    scheme, host, path, query, _ = _ADDRESS.fullmatch(base or "").groups()
    if scheme is None:
        return reference
    new_scheme, new_host, new_path, new_query, fragment = _ADDRESS.fullmatch(reference).groups()
    if new_scheme is not None or new_host is not None:
        scheme, host, path, query = new_scheme or scheme, new_host, without_dots(new_path), new_query
    elif new_path:
        start = "/" if host is not None and not path else path[:path.rfind("/") + 1]
        path, query = without_dots(new_path if new_path[0] == "/" else start + new_path), new_query
    elif new_query is not None:
        query = new_query
    return "".join((scheme, ":", "" if host is None else f"//{host}", path,
                    "" if query is None else f"?{query}", "" if fragment is None else f"#{fragment}"))


def page_links(url: str | None, page: str) -> Iterator[tuple[str, str]]:
    """Address and text of every link of a page, in order."""
    address, text = None, []
    for kind, value, attributes in tokens(page):
        if kind == "text":
            if address is not None:
                text.append(value)
        elif value == "a":
            if address is not None:
                yield address, " ".join(re.split(f"[{SPACE}]+", "".join(text).strip(SPACE)))
            href = attributes.get("href") if kind == "start" else None
            address, text = None if href is None else resolve(url, attribute_text(href).strip(SPACE)), []
    if address is not None:
        yield address, " ".join(re.split(f"[{SPACE}]+", "".join(text).strip(SPACE)))
