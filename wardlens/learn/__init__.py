"""Binary classifiers for sparse matrices, with tools to compare, explain and save them.

Any ``pyspark.ml`` classifier can be used through ``spark_ml.SparkClassifier``. Trees and neural
networks are trained with custom data-parallel passes, because Spark ML densifies every sparse row
for its trees, fits one candidate at a time, and does not support AdaBoost, leaf regularization,
ReLU activations or dropout.
"""
