"""vectorlab: prepare, reduce and classify tables of dense feature vectors on Spark.

Every public function takes and returns DataFrames. Raw inputs are line tables
(``set_name, line_no, line, loaded_at``); the library parses them into typed
vectors, lines descriptor files up with their metadata by position, fits
principal components, trains linear SVM, least-squares and logistic models per
data set, and scores them by ROC area and mean squared error.

Subpackages:

* ``sources``   - declared-schema readers, text files, model store
* ``functions`` - column expressions (number parsing, hash splits, vector maths)
* ``operators`` - the distributed building blocks (parse, number, combine,
  covariance, PCA, gradient descent, logistic fits, metrics, scoring)
* ``plans``     - end-to-end jobs and reports built from the operators
* ``streaming`` - Structured Streaming versions of the table-maintenance jobs
"""

__version__ = "0.1.0"
