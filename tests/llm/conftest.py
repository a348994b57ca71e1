from ..conftest import data_root, odd, sf001, spark, tiny

__all__ = ["data_root", "odd", "sf001", "spark", "tiny"]
