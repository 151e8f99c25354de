"""tallyspark: word and number analytics over large text tables on Apache Spark.

Subpackages:

* ``functions`` - column expressions (tokens, lines, key/value splits, number grammars)
* ``sources``   - declared-schema table readers, text and key/value files, the work folder
* ``operators`` - DataFrame -> DataFrame operators (counting, ordering, numbers, sketches)
* ``plans``     - whole queries over a data folder and end-to-end jobs that save outputs
* ``streaming`` - the same queries kept current over tables read as streams
"""

__version__ = "0.1.0"
