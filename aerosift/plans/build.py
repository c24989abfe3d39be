"""The batch build: raw readings and a gazetteer to the detail layer and the mart.

``BatchBuild`` wires the operators once, lazily.  Nothing is computed until a
caller asks for a DataFrame, and Catalyst sees one plan per question, so a
dashboard query over the mart prunes every column it does not need.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame

from aerosift.operators import detail, geo, mart, quality


@dataclass
class BatchBuild:
    """Everything derived from one raw table and one gazetteer, in one run."""

    raw: DataFrame
    places: DataFrame
    load_ts: Column | None = None

    @cached_property
    def valid(self) -> DataFrame:
        return quality.validate_readings(self.raw)

    @cached_property
    def rejected(self) -> DataFrame:
        return quality.rejected_readings(self.raw)

    @cached_property
    def sensors(self) -> DataFrame:
        return detail.merge_sensors(self.valid, load_ts=self.load_ts)

    @cached_property
    def records(self) -> DataFrame:
        return detail.merge_records(self.valid, load_ts=self.load_ts)

    @cached_property
    def weather(self) -> DataFrame:
        return detail.weather_rows(self.valid, self.load_ts)

    @cached_property
    def particles(self) -> DataFrame:
        return detail.particle_rows(self.valid, self.load_ts)

    @cached_property
    def points(self) -> DataFrame:
        """Each sensor's frozen coordinates: the last reading of its first window."""
        return detail.first_window_coordinates(self.valid)

    @cached_property
    def geocoded(self) -> DataFrame:
        return geo.reverse_geocode(self.points, self.places)

    @cached_property
    def locations(self) -> DataFrame:
        return detail.merge_locations(self.points, self.geocoded, load_ts=self.load_ts)

    @cached_property
    def mart_with_sums(self) -> DataFrame:
        return mart.build_mart(self.valid, self.sensors, self.locations, keep_sums=True)

    @cached_property
    def mart(self) -> DataFrame:
        return mart.mart_columns(self.mart_with_sums)
