import math
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seismark.functions import globe, grid, magnitudes, numbers, times
from seismark.settings import DashboardSettings, SwarmRule
from tests.support import NOW, at, make_df, records


def evaluate_expression(spark, data_type, values, expression):
    """Evaluate ``expression`` with ``values`` as column ``x`` and return the results in input order."""
    df = make_df(
        spark,
        f"position int, x {data_type}",
        [{"position": i, "x": x} for i, x in enumerate(values)],
    )
    return [
        row["result"]
        for row in records(
            df.select("position", expression.alias("result")).orderBy("position")
        )
    ]


def test_grid_size_is_kilometres_over_111_to_three_decimals(spark):
    radii = list(range(10, 201))
    expected = [int(Decimal(1000 * km) / 111 + Decimal("0.5")) for km in radii]
    assert [grid.grid_millidegrees(km) for km in radii] == expected
    assert (
        evaluate_expression(spark, "int", radii, grid.grid_millidegrees(F.col("x")))
        == expected
    )


@pytest.mark.parametrize("radius_km", [10, 50, 111, 200])
def test_cell_index_rounds_boundaries_away_from_zero(spark, radius_km):
    cell_size = Decimal(grid.grid_millidegrees(radius_km)) / 1000
    half_indices = [index + Decimal("0.5") for index in range(-2000, 2000)]
    boundaries = [float(half_index * cell_size) for half_index in half_indices]
    outer_indices = [
        int(half_index.to_integral_value(ROUND_HALF_UP)) for half_index in half_indices
    ]
    just_inside = [boundary * (1 - 1e-13) for boundary in boundaries]
    assert evaluate_expression(
        spark, "double", boundaries + just_inside, grid.cell_index("x", radius_km)
    ) == [
        *outer_indices,
        *(int(half_index) for half_index in half_indices),
    ]


def test_cell_centres_are_neither_clamped_nor_wrapped(spark):
    def snap_to_centre(radius_km):
        return grid.cell_centre(grid.cell_index("x", radius_km), radius_km)

    assert evaluate_expression(
        spark, "double", [0.224, -0.1, 2.925, 179.9, -179.9], snap_to_centre(50)
    ) == [0, 0, 3.15, 180, -180]
    assert evaluate_expression(spark, "double", [90.0], snap_to_centre(200)) == [90.1]


def test_round_to_one_decimal_rounds_half_away_from_zero(spark):
    values = [4.35, 4.25, -4.35, 4.349999904632568, 0.0, None]
    assert evaluate_expression(
        spark, "double", values, numbers.round_to_one_decimal(F.col("x"))
    ) == [4.4, 4.3, -4.4, 4.3, 0.0, None]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.floats(-1e7, 1e7), min_size=1, max_size=200))
def test_format_fixed_matches_python_rounding(spark, values):
    values = [*values, 4.25, 4.35, 0.05, -0.04, 1234.55]
    labels = F.array(
        numbers.format_fixed("x", 1, suffix=" km"),
        numbers.format_fixed("x", 2, prefix="M "),
    )
    assert evaluate_expression(spark, "double", values, labels) == [
        [f"{x:.1f} km", f"M {x:.2f}"] for x in values
    ]


def test_count_label_and_null_label(spark):
    assert evaluate_expression(
        spark, "bigint", [0, 1234567], numbers.format_count("x")
    ) == ["0", "1,234,567"]
    assert evaluate_expression(
        spark, "double", [None], numbers.format_fixed("x", 1, prefix="M ")
    ) == [None]


def test_finite_or_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate_expression(
        spark, "double", values, numbers.finite_or_null(F.col("x"))
    ) == [1.5, None, None, None, None]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.datetimes(
            datetime(1900, 1, 1), datetime(2200, 1, 1), timezones=st.just(UTC)
        ),
        max_size=100,
    )
)
def test_utc_functions_ignore_session_time_zone(spark, timestamps):
    dst_transition = datetime(2024, 3, 10, 2, 30, tzinfo=UTC)
    timestamps = [*timestamps, NOW, at(microseconds=-1), dst_transition]
    conversions = F.struct(
        times.format_iso_timestamp("x").alias("iso"),
        times.format_timestamp("x").alias("label"),
        times.utc_date("x").alias("date"),
        times.hour_start(times.epoch_hour("x")).alias("hour"),
        times.parse_iso_timestamp(times.format_iso_timestamp("x")).alias("parsed"),
    )
    assert evaluate_expression(spark, "timestamp", timestamps, conversions) == [
        {
            "iso": timestamp.isoformat(),
            "label": f"{timestamp:%Y-%m-%d %H:%M:%S}",
            "date": timestamp.date(),
            "hour": timestamp.replace(minute=0, second=0, microsecond=0),
            "parsed": timestamp,
        }
        for timestamp in timestamps
    ]


def test_parse_iso_timestamp(spark):
    valid = [
        "2024-01-31T00:00:00Z",
        "2024-01-31T00:00:00",
        "2024-01-31T00:00Z",
        "2024-01-31T05:30:00.000000000+05:30",
        "2024-01-30T20:30:00-0330",
    ]
    invalid = [
        "",
        "unknown",
        "2024",
        "31/01/2024 00.00",
        "2024-02-30T00:00:00Z",
        "2024-01-31T00:00:00 CET",
        None,
    ]
    parsed = evaluate_expression(
        spark, "string", valid + invalid, times.parse_iso_timestamp(F.col("x"))
    )
    assert parsed == [NOW] * len(valid) + [None] * len(invalid)


def test_from_epoch_millis_returns_null_when_out_of_range(spark):
    millis = [1706659200123, 2**62, None]
    assert evaluate_expression(
        spark, "bigint", millis, times.from_epoch_millis(F.col("x"))
    ) == [at(milliseconds=123), None, None]


def test_minutes_between_rounds_half_up(spark):
    end_times = [NOW + timedelta(seconds=seconds) for seconds in (29.999, 30, 90, 150)]
    assert evaluate_expression(
        spark, "timestamp", end_times, times.minutes_between(F.lit(NOW), F.col("x"))
    ) == [0, 1, 2, 3]


def test_bands_include_their_lower_bound(spark):
    values = [-3.0, 3.99, 4.0, 5.0, 6.0, 7.0, math.nan, None]
    expected = [
        "green",
        "green",
        "yellow",
        "orange",
        "red",
        "purple",
        "unknown",
        "unknown",
    ]
    assert (
        evaluate_expression(spark, "double", values, magnitudes.band_name("x"))
        == expected
    )


def test_markers_without_a_magnitude_are_small_and_grey(spark):
    values = [2.0, 5.0, -3.0, math.nan, None]
    assert evaluate_expression(
        spark, "double", values, magnitudes.marker_radius("x")
    ) == [35e3, 175e3, 63e3, 35e3, 35e3]
    glow = magnitudes.glow_color(magnitudes.band_color("x"))
    assert evaluate_expression(spark, "double", [7.0, math.nan], glow) == [
        [190, 0, 245, 28],
        [100, 120, 145, 28],
    ]


def test_area_id_handles_boundary_and_out_of_range_coordinates(spark):
    coordinates = [(-90.0, -180.0), (90.0, 179.9), (170.0, 190.0), (89.0, -170.0)]
    df = make_df(
        spark,
        "latitude double, longitude double",
        [{"latitude": lat, "longitude": lon} for lat, lon in coordinates],
    )
    assert [row[0] for row in df.select(globe.area_id(10)).collect()] == [
        0,
        647,
        613,
        613,
    ]


def test_settings_must_be_positive():
    with pytest.raises(ValueError, match="radius_km"):
        SwarmRule(radius_km=0)
    with pytest.raises(ValueError, match="window_hours"):
        DashboardSettings(window_hours=-1)
