"""Physical constants and status codes of the orbit model."""

import math
from enum import IntEnum

# WGS-72 Earth constants: radius (km), gravitational parameter (km^3/s^2) and zonal harmonics.
EARTH_RADIUS = 6378.135
MU = 398600.8
J2 = 0.001082616
J3 = -0.00000253881
J4 = -0.00000165597

# The square root of MU in Earth radii and minutes.
KE = 60.0 / math.sqrt(EARTH_RADIUS * EARTH_RADIUS * EARTH_RADIUS / MU)
TWO_PI = 2.0 * math.pi

# Orbital periods at or above this threshold require modelling lunar-solar perturbations and resonances.
DEEP_SPACE_MINUTES = 225


class Status(IntEnum):
    """Outcome of evaluating an element set. Positive values match the published SGP4 error codes."""

    DEEP_SPACE = -2
    MALFORMED = -1
    OK = 0
    MEAN_ECCENTRICITY = 1
    MEAN_MOTION = 2
    PERTURBED_ECCENTRICITY = 3
    SEMI_LATUS_RECTUM = 4
    DECAYED = 6
