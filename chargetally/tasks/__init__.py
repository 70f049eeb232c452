"""The only Python code that feeds run on executors: decoding workbooks, counting quotes and copying bytes.

These modules are pickled by value and import nothing from the rest of the package, so the package
does not need to be installed on executors.
"""

from pyspark import cloudpickle

from chargetally.tasks import files, quotes, xlsx

cloudpickle.register_pickle_by_value(files)
cloudpickle.register_pickle_by_value(quotes)
cloudpickle.register_pickle_by_value(xlsx)
