"""geoweather: daily weather for located entities, on Spark.

Every hotel gets one row per calendar day holding the mean Celsius and
Fahrenheit temperature of the weather readings in its 4-character geohash
cell on that day.  The package is organised the way a Spark job is:

* ``functions``  column expressions (geohash, strict JSON codec, wire keys)
* ``sources``    readers and writers for the weather history and topic captures
* ``operators``  DataFrame -> DataFrame building blocks (decode, spine, means,
                 changelog compaction, audits)
* ``plans``      end-to-end batch jobs over a folder of input tables
* ``streaming``  the same jobs on Structured Streaming
"""

from geoweather.session import recommended_conf, work_dir

__all__ = ["recommended_conf", "work_dir"]
