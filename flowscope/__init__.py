"""flowscope: network-flow threat analytics as Spark DataFrame jobs.

Clean and profile landed flow records, train and evaluate detectors with Spark
ML, score flows in batch or as a stream, turn scores into advisories with
ATT&CK and kill-chain context, roll them up into cases, posture and control
coverage, and export alerts as STIX, CEF, syslog or JSON.
"""

__version__ = "0.1.0"
