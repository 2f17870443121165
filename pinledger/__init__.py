"""pinledger: assigning and auditing parcel identification numbers (PINs) with Spark.

``pinledger.jobs`` runs each job over a folder of registry tables; the
subpackages hold the building blocks: ``sources`` (reading and storing tables),
``functions`` (column rules), ``operators`` (DataFrame to DataFrame steps),
``plans`` (batch assignment, ledgers, dashboards, publishing) and ``streaming``
(the continuous jobs).
"""
