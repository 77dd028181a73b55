"""Check the SGP4 orbit model against the verification cases published with its 2006 revision."""

import math
import re

import pytest

from orbitgauge.functions import lines
from orbitgauge.orbit.constants import Status
from orbitgauge.orbit.formulas import with_formulas
from orbitgauge.orbit.propagation import with_state

# Each case holds the two TLE lines and a map from minutes since epoch to position (km) and velocity (km/s).
NEAR_EARTH = {
    "eccentric": (
        "1 00005U 58002B   00179.78495062  .00000023  00000-0  28098-4 0  4753",
        "2 00005  34.2682 348.7242 1859667 331.7664  19.3264 10.82419157413667",
        {
            0: (
                7022.46529266,
                -1400.08296755,
                0.03995155,
                1.893841015,
                6.405893759,
                4.534807250,
            ),
            360: (
                -7154.03120202,
                -3783.17682504,
                -3536.19412294,
                4.741887409,
                -4.151817765,
                -2.093935425,
            ),
            720: (
                -7134.59340119,
                6531.68641334,
                3260.27186483,
                -4.113793027,
                -2.911922039,
                -2.557327851,
            ),
        },
    ),
    "moderate drag": (
        "1 06251U 62025E   06176.82412014  .00008885  00000-0  12808-3 0  3985",
        "2 06251  58.0579  54.0425 0030035 139.1568 221.1854 15.56387291  6774",
        {
            0: (
                3988.31022699,
                5498.96657235,
                0.90055879,
                -3.290032738,
                2.357652820,
                6.496623475,
            ),
            120: (
                -3935.69800083,
                409.10980837,
                5471.33577327,
                -3.374784183,
                -6.635211043,
                -1.942056221,
            ),
        },
    ),
    "perigee below 220 km": (
        "1 88888U          80275.98708465  .00073094  13844-3  66816-4 0    87",
        "2 88888  72.8435 115.9689 0086731  52.6988 110.5714 16.05824518  1058",
        {
            0: (
                2328.96975262,
                -5995.22051338,
                1719.97297192,
                2.912073281,
                -0.983417956,
                -7.090816210,
            ),
            120: (
                1020.69234558,
                2286.56260634,
                -6191.55565927,
                -3.746543902,
                6.467532721,
                1.827985678,
            ),
        },
    ),
    "perigee below 156 km": (
        "1 28350U 04020A   06167.21788666  .16154492  76267-5  18678-3 0  8894",
        "2 28350  64.9977 345.6130 0024870 260.7578  99.9590 16.47856722116490",
        {
            0: (
                6333.08123128,
                -1580.82852326,
                90.69355720,
                0.714634423,
                3.224246550,
                7.083128132,
            ),
            120: (
                -3990.93845855,
                3052.98341907,
                4155.32700629,
                -5.909006188,
                -0.876307966,
                -5.039131404,
            ),
        },
    ),
}
DEEP_SPACE = {
    "high drag": (
        "1 11801U          80230.29629788  .01431103  00000-0  14311-1      13",
        "2 11801  46.7916 230.4354 7318036  47.4722  10.4117  2.28537848    13",
        {
            0: (
                7473.37102491,
                428.94748312,
                5828.74846783,
                5.107155391,
                6.444680305,
                -0.186133297,
            ),
            360: (
                -3305.22148694,
                32410.84323331,
                -24697.16974954,
                -1.301137319,
                -1.151315600,
                -0.283335823,
            ),
            720: (
                14271.29083858,
                24110.44309009,
                -4725.76320143,
                -0.320504528,
                2.679841539,
                -2.084054355,
            ),
            1440: (
                9787.87836256,
                33753.32249667,
                -15030.79874625,
                -1.094251553,
                0.923589906,
                -1.522311008,
            ),
        },
    ),
    "backwards, near the Lyddane limit": (
        "1 04632U 70093B   04031.91070959 -.00000084  00000-0  10000-3 0  9955",
        "2 04632  11.4628 273.1101 1450506 207.6000 143.9350  1.20231981 44145",
        {
            0: (
                2334.11450085,
                -41920.44035349,
                -0.03867437,
                2.826321032,
                -0.065091664,
                0.570936053,
            ),
            -5184: (
                -29020.02587128,
                13819.84419063,
                -5713.33679183,
                -1.768068390,
                -3.235371192,
                -0.395206135,
            ),
        },
    ),
    "half-day resonance": (
        "1 08195U 75081A   06176.33215444  .00000099  00000-0  11873-3 0   813",
        "2 08195  64.1586 279.0717 6877146 264.7651  20.2257  2.00491383225656",
        {
            0: (
                2349.89483350,
                -14785.93811562,
                0.02119378,
                2.721488096,
                -3.256811655,
                4.498416672,
            ),
            120: (
                15223.91713658,
                -17852.95881713,
                25280.39558224,
                1.079041732,
                0.875187372,
                2.485682813,
            ),
            2880: (
                3417.20931586,
                -16038.79510665,
                1894.74934058,
                2.585515864,
                -2.596818146,
                4.456882556,
            ),
        },
    ),
    "half-day resonance, eccentricity over 0.7": (
        "1 09880U 77021A   06176.56157475  .00000421  00000-0  10000-3 0  9814",
        "2 09880  64.5968 349.3786 7069051 270.0229  16.3320  2.00813614112380",
        {
            0: (
                13020.06750784,
                -2449.07193500,
                1.15896030,
                4.247363935,
                1.597178501,
                4.956708611,
            ),
            120: (
                19190.32482476,
                9249.01266902,
                26596.71345328,
                -0.624960193,
                1.324550562,
                2.495697637,
            ),
            2880: (
                15500.53445068,
                -1332.90981042,
                3419.72315308,
                2.960917974,
                1.758331634,
                4.813698638,
            ),
        },
    ),
    "daily resonance": (
        "1 24208U 96044A   06177.04061740 -.00000094  00000-0  10000-3 0  1600",
        "2 24208   3.8536  80.0121 0026640 311.0977  48.3000  1.00778054 36119",
        {
            0: (
                7534.10987189,
                41266.39266843,
                -0.10801028,
                -3.027168008,
                0.558848996,
                0.207982755,
            ),
            120: (
                -14289.19940414,
                39469.05530051,
                1428.62838591,
                -2.893205245,
                -1.045447840,
                0.179634249,
            ),
            1440: (
                5501.08137100,
                41590.27784405,
                138.32522930,
                -3.050691874,
                0.409203052,
                0.207958133,
            ),
        },
    ),
    "geostationary": (
        "1 28626U 05008A   06176.46683397 -.00000205  00000-0  10000-3 0  2190",
        "2 28626   0.0019 286.9433 0000335  13.7918  55.6504  1.00270176  4891",
        {
            0: (
                42080.71852213,
                -2646.86387436,
                0.81851294,
                0.193105177,
                3.068688251,
                0.000438449,
            ),
            120: (
                37740.00085593,
                18802.76872802,
                3.45512584,
                -1.371035206,
                2.752105932,
                0.000336883,
            ),
        },
    ),
}
STATE = ["px", "py", "pz", "pvx", "pvy", "pvz"]


def make_propagation_inputs(spark, cases):
    rows = [
        (name, line1, line2, float(minutes))
        for name, (line1, line2, states) in cases.items()
        for minutes in states
    ]
    df = spark.createDataFrame(
        rows, "name string, tle_line1 string, tle_line2 string, minutes double"
    )
    return df.withColumn("elements", lines.decode())


def assert_published_states(result_df, cases):
    rows = result_df.collect()
    assert {row.name for row in rows} == set(cases)
    errors = {
        (row.name, row.minutes): math.dist(
            [row[name] for name in STATE], cases[row.name][2][row.minutes]
        )
        for row in rows
    }
    assert {case: error for case, error in errors.items() if error > 1e-6} == {}


def test_near_earth_propagation(spark):
    assert_published_states(
        with_state(
            make_propagation_inputs(spark, NEAR_EARTH), "elements", "p", "minutes"
        ),
        NEAR_EARTH,
    )


def test_near_earth_states_at_epoch(spark):
    assert_published_states(
        with_state(
            make_propagation_inputs(spark, NEAR_EARTH).filter("minutes = 0"),
            "elements",
            "p",
        ),
        NEAR_EARTH,
    )


def test_full_model_propagates_near_earth_and_deep_space_orbits(spark):
    cases = NEAR_EARTH | DEEP_SPACE
    assert_published_states(
        with_state(
            make_propagation_inputs(spark, cases),
            "elements",
            "p",
            "minutes",
            deep_space=True,
        ),
        cases,
    )


def test_full_model_states_at_epoch(spark):
    cases = NEAR_EARTH | DEEP_SPACE
    at_epoch_df = make_propagation_inputs(spark, cases).filter("minutes = 0")
    assert_published_states(
        with_state(at_epoch_df, "elements", "p", deep_space=True), cases
    )


def test_near_earth_model_rejects_deep_space_orbits(spark):
    result_df = with_state(
        make_propagation_inputs(spark, DEEP_SPACE), "elements", "p", "minutes"
    )
    assert result_df.select("pstatus", "px", "pvz").distinct().collect() == [
        (Status.DEEP_SPACE, None, None)
    ]


@pytest.mark.parametrize("deep_space", [False, True])
def test_generated_methods_are_within_jit_size_limit(spark, capsys, deep_space):
    result_df = with_state(
        make_propagation_inputs(spark, NEAR_EARTH),
        "elements",
        "p",
        "minutes",
        deep_space=deep_space,
    )
    result_df.filter("px > 0").explain("codegen")
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    ]
    assert (
        method_sizes and 0 < min(method_sizes) and max(method_sizes) < 8000
    ), method_sizes


def test_with_formulas_rejects_existing_column_name(spark):
    with pytest.raises(ValueError, match="id"):
        with_formulas(spark.range(1), {"id": "1"})
