"""Property settings shared by all reports."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Fixed facts about the analysed property.

    utc_offset_hours: the property's time zone as a fixed offset (no daylight
        saving); all labels and periods use this local wall-clock time.
    search_media: first-touch media that count as search traffic.
    live_country: country kept by the live region report.
    weekday_labels: Korean weekday names, Sunday to Saturday.
    """

    utc_offset_hours: int = 9
    search_media: tuple[str, ...] = ("organic", "brandsearch")
    live_country: str = "South Korea"
    weekday_labels: tuple[str, ...] = ("일", "월", "화", "수", "목", "금", "토")

    @property
    def offset_us(self) -> int:
        return self.utc_offset_hours * 3600 * 1_000_000


DEFAULT_SETTINGS = Settings()
