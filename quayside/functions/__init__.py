"""Column expression builders that take and return Spark SQL strings.

They use only built-in functions and work wherever Spark accepts an expression: ``selectExpr``, ``where``
or ``functions.expr``. A SQL string reaches the JVM in one call, whereas a ``Column`` tree needs several per node.
"""
