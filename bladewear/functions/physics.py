"""Rotor and atmosphere physics as native Column expressions.

Every function maps Columns to a Column, so it runs inside whole-stage code generation and never
leaves the JVM. Where the coded formula and the textbook formula differ, the coded form is the
default and ``physical=True`` selects the textbook one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Constants of the barometric and ideal-gas formulas: sea-level pressure in Pa, the lapse term
# per metre, the barometric exponent, the specific gas constant of dry air in J/(kg K), and the
# offset from Celsius to Kelvin.
SEA_LEVEL_PRESSURE_PA = 101325.0
LAPSE_PER_M = 2.25577e-5
BAROMETRIC_EXPONENT = 5.25588
GAS_CONSTANT_DRY_AIR = 287.05
KELVIN_OFFSET = 273.15


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def kelvin(temp_c: Column | str) -> Column:
    """Celsius to Kelvin."""
    return _col(temp_c) + F.lit(KELVIN_OFFSET)


def air_pressure(elevation_m: Column | str, physical: bool = False) -> Column:
    """Air pressure in Pa at an elevation.

    The default raises only the lapse term to the barometric exponent, so elevation barely
    matters; ``physical=True`` uses ``p0 * (1 - L * h) ^ 5.25588``. Negative elevations give NULL.
    """
    h = _col(elevation_m)
    if physical:
        value = F.lit(SEA_LEVEL_PRESSURE_PA) * F.pow(F.lit(1.0) - F.lit(LAPSE_PER_M) * h, F.lit(BAROMETRIC_EXPONENT))
    else:
        value = F.lit(SEA_LEVEL_PRESSURE_PA) * (F.lit(1.0) - F.pow(F.lit(LAPSE_PER_M) * h, F.lit(BAROMETRIC_EXPONENT)))
    return F.when(h >= 0, value)


def air_density(temp_kelvin: Column | str, elevation_m: Column | str, physical: bool = False) -> Column:
    """Air density in kg/m3 from temperature in Kelvin and elevation, ideal gas law."""
    return F.try_divide(air_pressure(elevation_m, physical), F.lit(GAS_CONSTANT_DRY_AIR) * _col(temp_kelvin))


def adjusted_wind_speed(wind_speed: Column | str, density: Column | str, rho_ref: float = 1.0) -> Column:
    """Wind speed scaled by the cube root of the density ratio ``rho / rho_ref``."""
    return _col(wind_speed) * F.pow(F.try_divide(_col(density), F.lit(float(rho_ref))), F.lit(1.0 / 3.0))


def wind_speed_bin(adjusted_speed: Column | str) -> Column:
    """Adjusted wind speed rounded half up to one decimal, the power-curve bin."""
    return F.round(_col(adjusted_speed), 1)


def turbulence_intensity(wind_speed_std: Column | str, wind_speed: Column | str) -> Column:
    """Standard deviation over mean wind speed; NULL in calm."""
    return F.try_divide(_col(wind_speed_std), _col(wind_speed))


def gear_ratio(generator_rpm: Column | str, rotor_rpm: Column | str) -> Column:
    """Generator over rotor speed; NULL while the rotor stands."""
    return F.try_divide(_col(generator_rpm), _col(rotor_rpm))


def tip_speed(rotor_rpm: Column | str, rotor_diameter_m: Column | str, physical: bool = False) -> Column:
    """Blade tip speed.

    Coded form ``rpm * pi * d / 2``; ``physical=True`` gives metres per second, ``rpm * pi * d / 60``.
    """
    divisor = 60.0 if physical else 2.0
    return _col(rotor_rpm) * F.lit(math.pi) * _col(rotor_diameter_m) / F.lit(divisor)


def tip_speed_factor(rotor_diameter_m: Column | str, physical: bool = False) -> Column:
    """The per-turbine constant that turns rotor rpm into tip speed."""
    divisor = 60.0 if physical else 2.0
    return F.lit(math.pi) * _col(rotor_diameter_m) / F.lit(divisor)


def rain_wind(rainfall: Column | str, tip: Column | str, offset: float = 1.0) -> Column:
    """Rain-wind erosion exposure ``(rain + offset) * tip speed``; ``offset=0`` is rain times tip speed."""
    return (_col(rainfall) + F.lit(float(offset))) * _col(tip)


def turbine_age(inspected_on: Column | str, commissioned_on: Column | str) -> Column:
    """Whole days between commissioning and an inspection; negative if commissioned later."""
    return F.datediff(_col(inspected_on), _col(commissioned_on))


def log_exposure(x: Column | str) -> Column:
    """``ln(x + 1)``; NULL unless ``x + 1`` is positive."""
    arg = _col(x) + F.lit(1.0)
    return F.when(arg > 0, F.log(arg))


def inverse_log(x: Column | str) -> Column:
    """``exp(x) - 1``, the inverse of :func:`log_exposure`."""
    return F.expm1(_col(x))


def pitch_error(position: Column | str, target: Column | str) -> Column:
    """Absolute pitch error of one blade, in degrees."""
    return F.abs(_col(position) - _col(target))


def gear_oil_delta(oil_c: Column | str, ambient_c: Column | str) -> Column:
    """Absolute gap between gear-oil and ambient temperature."""
    return F.abs(_col(oil_c) - _col(ambient_c))


def icing_flag(air_temp_c: Column | str, wind_icefree: Column | str, wind: Column | str,
               max_temp_c: float = 3.0, max_gap: float = 1.0) -> Column:
    """1 when it is cold and the heated anemometer disagrees with the plain one, else 0.

    Missing inputs count as not icing.
    """
    cond = (_col(air_temp_c) < F.lit(max_temp_c)) & (F.abs(_col(wind_icefree) - _col(wind)) > F.lit(max_gap))
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def met_turbulence(wind_std: Column | str, wind: Column | str) -> Column:
    """Turbulence intensity of a met-mast anemometer; NULL when the mean speed is 0 or missing."""
    return F.try_divide(_col(wind_std), _col(wind))


def wind_shear(v_high: Column | str, v_low: Column | str, z_high: float = 80.0, z_low: float = 40.0) -> Column:
    """Power-law shear exponent ``ln(v_hi / v_lo) / ln(z_hi / z_lo)``; NULL unless both speeds are positive."""
    hi, lo = _col(v_high), _col(v_low)
    return F.when((hi > 0) & (lo > 0), F.log(hi / lo) / F.lit(math.log(z_high / z_low)))


def direction_sin(degrees: Column | str) -> Column:
    """Sine of a bearing in degrees."""
    return F.sin(F.radians(_col(degrees)))


def direction_cos(degrees: Column | str) -> Column:
    """Cosine of a bearing in degrees."""
    return F.cos(F.radians(_col(degrees)))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values pass through."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))
