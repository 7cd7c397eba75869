"""The data contract shared by producers, rule authors and the analytics store."""

from __future__ import annotations

from dataclasses import dataclass

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 60 * MS_PER_MINUTE
MS_PER_DAY = 24 * MS_PER_HOUR

# Fields that producers include in every event.
NAME_FIELD = "_eventname"
ACCOUNT_FIELD = "_accountid"
DEVICE_FIELD = "_distinctid"
ADDRESS_FIELD = "_ip"
EVENT_ID_FIELD = "_keyid"
TIME_FIELD = "_time"

# JSON keys of a track record. Any target whose name contains the marker is written at the record's top level.
TOP_LEVEL_MARKER = "#"
NAME_MEMBER = "#event_name"
ACCOUNT_MEMBER = "#account_id"
DEVICE_MEMBER = "#distinct_id"
ADDRESS_MEMBER = "#ip"
TIME_MEMBER = "#time"
ZONE_MEMBER = "#zone_offset"
TYPE_MEMBER = "#type"
PROPERTIES_MEMBER = "properties"

# The three reminder events, which share one rule.
REMINDER_RULE = "remind"
REMINDER_SUBSCRIBED = "sub_seven_day_remind"
REMINDER_SENT = "remind_message_sended"
REMINDER_RETURNED = "seven_day_remind_back"


@dataclass(frozen=True)
class Conventions:
    """Deployment-level settings that rules cannot express.

    Attributes:
        name_field: the event field that selects the rule.
        aliases: ``(event name, rule key)`` pairs for events that share a rule.
        record_type: the value written to every record's ``#type``.
        text_limit: strings of this many characters or more are too long for the analytics store.
        text_cut: the length that oversized strings are truncated to.
        clock_shift_hours: how many hours producer timestamps are ahead of the actual time.
        zone_offset_hours: the UTC offset used to format timestamps and to parse those without a time zone.
        count_fields: the fields holding a count before and after a change.
        increase_label: the change label used when the count increased.
        decrease_label: the change label used otherwise, including when the count is unchanged.
        lenient: also accept non-standard dates, and non-standard JSON in events, their string fields and rules.
    """

    name_field: str = NAME_FIELD
    aliases: tuple[tuple[str, str], ...] = (
        (REMINDER_SUBSCRIBED, REMINDER_RULE),
        (REMINDER_SENT, REMINDER_RULE),
        (REMINDER_RETURNED, REMINDER_RULE),
    )
    record_type: str = "track"
    text_limit: int = 2048
    text_cut: int = 2000
    clock_shift_hours: int = 8
    zone_offset_hours: int = 8
    count_fields: tuple[str, str] = ("old_cnt", "new_cnt")
    increase_label: str = "增加"
    decrease_label: str = "减少"
    lenient: bool = False

    @property
    def clock_shift_ms(self) -> int:
        return self.clock_shift_hours * MS_PER_HOUR

    @property
    def zone_offset_ms(self) -> int:
        return self.zone_offset_hours * MS_PER_HOUR

    def names_of(self, rule_key: str) -> list[str]:
        """Return all event names that may resolve to ``rule_key``."""
        return [rule_key, *(name for name, key in self.aliases if key == rule_key)]


DEFAULTS = Conventions()
