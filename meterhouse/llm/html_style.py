"""Resolve the CSS cascade of a page's embedded style sheets for ``display``, ``visibility`` and ``white-space``."""

import re
from collections.abc import Iterator, Mapping
from itertools import count
from math import inf
from typing import NamedTuple

SCREEN_MEDIA = ("all", "screen")

_SCREEN_BLOCKS = frozenset(f"@media {medium}" for medium in SCREEN_MEDIA)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_BRACE = re.compile(r"([{}])")
_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space)\s*+:\s*+([\w-]++)\s*+(!\s*+important)?"
)
_SIMPLE_SELECTOR = re.compile(r"[.#]?[\w-]++|\[[\w-]++\]")
_COMPOUND_SELECTOR = re.compile(f"(?:{_SIMPLE_SELECTOR.pattern})++")
_INLINE_SPECIFICITY = (inf,)


class _Declaration(NamedTuple):
    """A CSS declaration, ordered by cascade precedence. For each property, the one that sorts last applies."""

    important: bool
    specificity: tuple
    position: int
    name: str
    value: str


class StyleSheets:
    """CSS rules that match only on an element's own tag, classes, id and attribute names, such as ``div.tab.open``.

    Selectors with combinators or pseudo-classes are ignored, as are non-screen and size-dependent media queries.
    """

    def __init__(self):
        # Each selector is stored as a set of conditions (simple selectors) and indexed by one of them.
        self._rules: dict[str, dict[frozenset[str], dict[str, _Declaration]]] = {}
        self._positions = count()

    def add(self, css: str) -> None:
        for selectors, body in _parse_screen_rules(css):
            if declarations := self._declarations(body):
                for selector in map(str.strip, selectors.split(",")):
                    if _COMPOUND_SELECTOR.fullmatch(selector):
                        self._add_rule(selector, declarations)

    def style(self, tag: str, attributes: Mapping[str, str]) -> dict[str, str]:
        """Return the cascaded value of each property, resolved by importance, then specificity, then source order."""
        applicable = (
            self._declarations(attributes["style"]) if "style" in attributes else []
        )
        if self._rules:
            satisfied = {
                tag,
                f"#{attributes.get('id', '')}",
                *(f"[{name}]" for name in attributes),
            }
            satisfied.update(f".{name}" for name in attributes.get("class", "").split())
            for condition in satisfied:
                for conditions, by_property in self._rules.get(condition, {}).items():
                    if conditions <= satisfied:
                        applicable += by_property.values()
        return {
            declaration.name: declaration.value for declaration in sorted(applicable)
        }

    def _add_rule(self, selector: str, declarations: list[_Declaration]) -> None:
        conditions = [
            part if part[0] in ".#" else part.lower()
            for part in _SIMPLE_SELECTOR.findall(selector)
        ]
        specificity = (
            selector.count("#"),
            selector.count(".") + selector.count("["),
            selector[0] not in "#.[",
        )
        index_key = min(
            conditions, key=lambda condition: len(self._rules.get(condition, ()))
        )
        by_property = self._rules.setdefault(index_key, {}).setdefault(
            frozenset(conditions), {}
        )
        for candidate in (
            declaration._replace(specificity=specificity)
            for declaration in declarations
        ):
            by_property[candidate.name] = max(
                candidate, by_property.get(candidate.name, candidate)
            )

    def _declarations(self, css: str) -> list[_Declaration]:
        """Parse a block and return the highest-precedence declaration per property, with inline specificity."""
        parsed = [
            _Declaration(
                bool(important), _INLINE_SPECIFICITY, next(self._positions), name, value
            )
            for name, value, important in _DECLARATION.findall(css.lower())
        ]
        return list(
            {declaration.name: declaration for declaration in sorted(parsed)}.values()
        )


def _parse_screen_rules(css: str) -> Iterator[tuple[str, str]]:
    """Yield the selector list and body of each rule that applies to all screens."""
    parts = _BRACE.split(_COMMENT.sub("", css))
    open_blocks = [("@media all", True)]
    for text, brace in zip(parts[::2], parts[1::2]):
        prelude, applies = open_blocks[-1]
        if brace == "{":
            open_blocks.append(
                (text.rpartition(";")[2].strip(), applies and prelude in _SCREEN_BLOCKS)
            )
        elif len(open_blocks) > 1:
            open_blocks.pop()
            if applies:
                yield prelude, text
