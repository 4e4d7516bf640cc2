"""Fixed codes and defaults of the service desk, gathered in one frozen object."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Journal action codes of the desk.
CREATED_AT_DESK = 1
CREATED_IN_PORTAL = 19
CREATED_FROM_MAIL = 18
FORWARD_TO_USER = 2
FORWARD_TO_ROLE = 3
FORWARD_TO_ROLE_AND_USER = 30
ROLE_CHANGED = 74
EDIT = 4
ACCEPT = 7
CLOSE = 8
EMAIL = 11
RESOLVE = 84

# Role events: the role is the first fragment for these actions ...
ROLE_FROM_FIRST_FRAGMENT = (1, 19, 3, 30)
# ... and the second fragment (the new role) for a role change.
ROLE_FROM_SECOND_FRAGMENT = (74,)
ROLE_EVENT_ACTIONS = ROLE_FROM_FIRST_FRAGMENT + ROLE_FROM_SECOND_FRAGMENT

# Participants: the acting user for accept, close, e-mail and resolve; the
# forwarded user (first fragment) for action 2; the second fragment for 30.
PARTICIPANT_CREATOR_ACTIONS = (7, 8, 11, 84)

# Manual agent actions counted as interactions: edit, accept, close, merge (9, 33, 34),
# e-mail, type changes (66 to 69), pause (82, 83) and resolve.
INTERACTION_ACTIONS = (4, 7, 8, 9, 11, 33, 34, 66, 67, 68, 69, 82, 83, 84)

# Forward-type actions (to user, to role, to role and user, role change).
FORWARD_ACTIONS = (2, 3, 30, 74)

# Creation channels and their names.
CHANNELS = {1: "desk", 19: "portal", 18: "mail"}

CLOSED_STATE = 204
FIRST_LEVEL_ROLE_TYPE = 10
MINUTES_PER_DAY = 1440

DEFAULT_AS_OF = dt.datetime(2024, 9, 1, 0, 0, 0)
DEFAULT_LOOKBACK_YEARS = 3
CALENDAR_START = dt.date(2010, 1, 1)
CALENDAR_END = dt.date(2099, 12, 31)


@dataclass(frozen=True)
class DeskConfig:
    """Reference time and the report scope shared by the jobs.

    ``as_of`` stands for "now" in every report; it is a UTC wall-clock time.
    ``lookback_years`` bounds ticket creation (or journal time for agent
    activity) from below, with no upper bound.

    ``ignore_null_defaults``: a null default role normally makes the "not a
    default role" test unknown (SQL ``NOT IN``), which hides every
    non-first-level role; set it to drop null defaults first.
    ``wrap_midnight``: slot ends are taken modulo a day, so an end of 1440
    becomes 00:00 (and such a window counts negative time); set it to False to
    keep 1440 as the end of the day.
    """

    as_of: dt.datetime = DEFAULT_AS_OF
    lookback_years: int = DEFAULT_LOOKBACK_YEARS
    calendar_start: dt.date = CALENDAR_START
    calendar_end: dt.date = CALENDAR_END
    closed_state: int = CLOSED_STATE
    first_level_role_type: int = FIRST_LEVEL_ROLE_TYPE
    interaction_actions: tuple[int, ...] = field(default=INTERACTION_ACTIONS)
    ignore_null_defaults: bool = False
    wrap_midnight: bool = True

    def lookback_start(self) -> dt.datetime:
        """``as_of`` minus whole calendar years; 29 February becomes 28 February."""
        year = self.as_of.year - self.lookback_years
        try:
            return self.as_of.replace(year=year)
        except ValueError:
            return self.as_of.replace(year=year, day=28)


DEFAULT = DeskConfig()
