import os

# The dense reference fits are small, so extra BLAS threads would only contend with Spark's.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
