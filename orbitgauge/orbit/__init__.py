"""The SGP4 orbit model as Spark SQL projections.

The equations are those of Hoots and Roehrich, *Spacetrack Report No. 3* (1980), as revised by
Vallado, Crawford, Hujsak and Kelso (AIAA 2006-6753). Inside the model, lengths are in Earth radii,
times in minutes and angles in radians.
"""
