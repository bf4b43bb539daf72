"""A chat template whose output can be parsed losslessly back into the original turns.

    conversation := begin turn*
    turn         := opening text closing              for a role with dedicated markers
                  | [ROLE] name [/ROLE] text [/TURN]  for any other role

A marker inside a name or text is escaped by inserting a backslash after its first character, as
in `[\\INST]`. If there are already backslashes at that position, one more is added.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain
from typing import NamedTuple

ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}


class Turn(NamedTuple):
    role: str
    text: str


class RenderedConversation(NamedTuple):
    """The rendered `text`, with the (start, end) code point offsets of each turn's content."""

    text: str
    spans: list[tuple[int, int]]
    n_escaped: int


class TemplateParseError(ValueError):
    """Raised when text does not match the template grammar."""


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that start a conversation and delimit turns for known and custom roles."""

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(default_factory=ROLE_MARKERS.copy)
    other_role: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")

    def __post_init__(self) -> None:
        if any(len(marker) < 2 or "\\" in marker for marker in self._markers):
            raise ValueError("a marker needs two characters or more, and no backslash")

    def format(self, turns: Sequence[Turn]) -> RenderedConversation:
        """Render the turns, escaping progressively more of them until the output round-trips."""
        for turns_to_escape in self._attempts(turns):
            rendered = self._render(turns, turns_to_escape)
            if self._gives_back(rendered.text, turns):
                return rendered
        raise TemplateParseError(
            "the template is ambiguous: no escaping gives the turns back"
        )

    def parse(self, text: str) -> list[Turn]:
        """Parse a formatted conversation into turns. Raises `TemplateParseError` if malformed."""
        if not text.startswith(self.begin):
            raise TemplateParseError(f"expected {self.begin} at 0")
        turns, pos = [], len(self.begin)
        while pos < len(text):
            match = self._any_marker.match(text, pos)
            if match and match[0] == self.other_role[0]:
                role, pos = self._read_up_to(self.other_role[1], text, match.end())
            elif match and match[0] in self._role_of:
                role, pos = self._role_of[match[0]], match.end()
            else:
                raise TemplateParseError(f"expected a turn at {pos}")
            content, pos = self._read_up_to(
                self.roles.get(role, self.other_role)[-1], text, pos
            )
            turns.append(Turn(role, content))
        return turns

    def escape(self, content: str) -> str:
        return self._backslash_place.sub(r"\\", content)

    def unescape(self, content: str) -> str:
        return self._added_backslash.sub("", content) if "\\" in content else content

    def _attempts(self, turns: Sequence[Turn]) -> Iterator[set[Turn]]:
        """Yield sets of turns to escape: none, those that fail to round-trip alone, then all."""
        yield set()
        yield {
            t for t in turns if not self._gives_back(self._render([t], set()).text, [t])
        }
        yield set(turns)

    def _render(
        self, turns: Sequence[Turn], turns_to_escape: set[Turn]
    ) -> RenderedConversation:
        parts = [self.begin]
        spans = []
        length = len(self.begin)
        for turn in turns:
            name, content = map(self.escape, turn) if turn in turns_to_escape else turn
            *opening_markers, closing = self.roles.get(turn.role, self.other_role)
            opening = name.join(opening_markers)
            parts += [opening, content, closing]
            spans.append((length + len(opening), length + len(opening) + len(content)))
            length = spans[-1][1] + len(closing)
        return RenderedConversation(
            "".join(parts), spans, sum(turn in turns_to_escape for turn in turns)
        )

    def _gives_back(self, text: str, turns: Sequence[Turn]) -> bool:
        try:
            return self.parse(text) == list(turns)
        except TemplateParseError:
            return False

    def _read_up_to(self, closing: str, text: str, pos: int) -> tuple[str, int]:
        match = self._any_marker.search(text, pos)
        if not match or match[0] != closing:
            raise TemplateParseError(
                f"expected {closing} as the first marker after {pos}"
            )
        return self.unescape(text[pos : match.start()]), match.end()

    @cached_property
    def _markers(self) -> list[str]:
        markers = {self.begin, *self.other_role, *chain(*self.roles.values())}
        return sorted(markers, key=lambda marker: (-len(marker), marker))

    @cached_property
    def _role_of(self) -> dict[str, str]:
        return {opening: role for role, (opening, _) in self.roles.items()}

    @cached_property
    def _any_marker(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self._markers)))

    @cached_property
    def _backslash_place(self) -> re.Pattern:
        return self._within_markers("")

    @cached_property
    def _added_backslash(self) -> re.Pattern:
        return self._within_markers(r"\\")

    def _within_markers(self, pattern: str) -> re.Pattern:
        """Build a regex for `pattern` right after the first character of a possibly escaped marker."""
        marker_parts = (
            (re.escape(marker[0]), re.escape(marker[1:])) for marker in self._markers
        )
        alternatives = (
            rf"(?<={first}){pattern}(?=\\*{rest})" for first, rest in marker_parts
        )
        return re.compile("|".join(alternatives))
