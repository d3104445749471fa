"""Ad click jobs: reports, fraud prevention and real-time trends."""
