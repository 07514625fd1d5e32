"""Fixed vocabularies of the flow-security domain.

Everything here is small, fixed-size reference data (a few dozen entries at
most). It is turned into literal map columns or tiny broadcast tables, so no
lookup here ever grows with the data.
"""

from __future__ import annotations

# Flow classes in the order used by probability arrays (alphabetical).
CLASSES = ["BENIGN", "Botnet", "BruteForce", "DDoS", "DoS", "Infiltration", "PortScan", "WebAttack"]
ATTACK_CLASSES = [c for c in CLASSES if c != "BENIGN"]
BENIGN = "BENIGN"

# Severity ladder, highest first, with its numeric rank.
SEVERITY_RANK = {"Critical": 4, "High": 3, "Medium": 2, "Low": 1, "Informational": 0}
SEVERITIES = list(SEVERITY_RANK)

# Flow features: destination port, then the 30 measured columns, in table order.
FEATURES = [
    "destination_port",
    "flow_duration",
    "total_fwd_packets",
    "total_backward_packets",
    "total_length_of_fwd_packets",
    "total_length_of_bwd_packets",
    "fwd_packet_length_max",
    "fwd_packet_length_mean",
    "bwd_packet_length_mean",
    "flow_bytes_s",
    "flow_packets_s",
    "flow_iat_mean",
    "flow_iat_std",
    "fwd_iat_mean",
    "bwd_iat_mean",
    "fwd_packets_s",
    "bwd_packets_s",
    "fin_flag_count",
    "syn_flag_count",
    "rst_flag_count",
    "psh_flag_count",
    "ack_flag_count",
    "urg_flag_count",
    "down_up_ratio",
    "average_packet_size",
    "init_win_bytes_forward",
    "init_win_bytes_backward",
    "active_mean",
    "idle_mean",
    "bwd_psh_flags",
    "cwe_flag_count",
]

# Kill-chain stages, numbered 1-7.
KILL_CHAIN = [
    "Reconnaissance",
    "Weaponization",
    "Delivery",
    "Exploitation",
    "Installation",
    "Command & Control",
    "Actions on Objectives",
]

DASH = "—"

# Per attack class: ATT&CK technique id, technique name, tactic, kill-chain stage,
# response priority and owning team. BENIGN carries an em dash for technique,
# tactic and stage.
CLASS_CONTEXT = {
    "PortScan": ("T1046", "Network Service Discovery", "Discovery", "Reconnaissance", "P3", "vulnerability management"),
    "BruteForce": ("T1110", "Brute Force", "Credential Access", "Delivery", "P2", "identity"),
    "WebAttack": ("T1190", "Exploit Public-Facing Application", "Initial Access", "Exploitation", "P2", "application security"),
    "Infiltration": ("T1078", "Valid Accounts", "Lateral Movement", "Installation", "P1", "data-loss response"),
    "Botnet": ("T1071", "Application Layer Protocol", "Command and Control", "Command & Control", "P1", "incident response"),
    "DDoS": ("T1498", "Network Denial of Service", "Impact", "Actions on Objectives", "P1", "network edge"),
    "DoS": ("T1499", "Endpoint Denial of Service", "Impact", "Actions on Objectives", "P1", "network platform"),
    "BENIGN": (DASH, "No technique", DASH, DASH, None, None),
}

# Our own response wording per attack class: objective, then recommended actions
# (the first is the plan's first action).
CLASS_RESPONSE = {
    "PortScan": (
        "Shrink the exposed service footprint",
        ["Rate-limit or block the scanning sources", "Review exposed ports against the service inventory",
         "Raise logging on probed hosts"],
    ),
    "BruteForce": (
        "Stop credential guessing before an account falls",
        ["Lock or throttle the targeted accounts", "Enforce multi-factor sign-in on the service",
         "Block the guessing sources at the edge"],
    ),
    "WebAttack": (
        "Protect the web tier from exploitation",
        ["Apply web firewall rules for the attacked paths", "Patch and review the targeted application",
         "Search application logs for successful requests"],
    ),
    "Infiltration": (
        "Contain the foothold and prevent data loss",
        ["Take the inside hosts that exchanged these flows off the network", "Replace every password and key those hosts held",
         "List what they sent outside since the first flow"],
    ),
    "Botnet": (
        "Cut command-and-control traffic",
        ["Cut the hosts off from the controller's addresses", "Rebuild hosts that ran the implant",
         "Search other sensors for hosts that call out at the same interval"],
    ),
    "DDoS": (
        "Keep the edge available under volumetric load",
        ["Have the flood dropped before it reaches our own line", "Refuse senders that open connections and never answer",
         "Move the target to another address if the line stays full"],
    ),
    "DoS": (
        "Keep the targeted platform responsive",
        ["Slow down the clients that hold most sessions", "Close idle and half-open sessions sooner",
         "Scale or shield the targeted service"],
    ),
}
GENERIC_ACTIONS = ["Review the flow in context", "Confirm with host telemetry", "Document the triage decision"]

# The ten advisory rules: number, id, class tested (None for the two cross-class
# rules), severity, and our own title.
RULES = [
    (1, "R-DDoS-001", "DDoS", "Critical", "Many senders flood one target"),
    (2, "R-DoS-001", "DoS", "High", "A sender wears a service down"),
    (3, "R-Scan-001", "PortScan", "Medium", "Host probed for open services"),
    (4, "R-BF-001", "BruteForce", "High", "Sign-ins tried over and over"),
    (5, "R-Bot-001", "Botnet", "Critical", "Host answers to a remote controller"),
    (6, "R-Web-001", "WebAttack", "High", "Hostile requests reach a web application"),
    (7, "R-Inf-001", "Infiltration", "Critical", "Foothold behind the perimeter"),
    (8, "R-Benign-001", "BENIGN", "Informational", "Nothing stands out"),
    (9, "R-Unsure-001", None, "Medium", "Model doubts its own attack verdict"),
    (10, "R-Rate-001", None, "High", "Packets arrive faster than any normal use"),
]

# Our own recommended actions per advisory rule, from what the rule has seen.
RULE_ACTIONS = {
    "R-DDoS-001": ["Divert the target's traffic to a filter", "Ask upstream providers to filter the flood", "Watch the link's load until it settles"],
    "R-DoS-001": ["Limit sessions per client on the service", "Move real users to a spare instance", "Check the service log for stuck requests"],
    "R-Scan-001": ["Compare probed ports with what should be open", "Close services that nobody owns", "Watch the scanner's next targets"],
    "R-BF-001": ["Look for a success among the failed sign-ins", "Lock accounts under attack", "Ask for a second factor"],
    "R-Bot-001": ["Take the host off the network", "Keep a memory image for analysis", "Look up who else talks to this controller"],
    "R-Web-001": ["Read the requests in the web server's log", "Filter the attacked path", "Fix the flaw that the requests aim at"],
    "R-Inf-001": ["Find out how the host was entered", "Change passwords that were used on it", "Check what data has left"],
    "R-Benign-001": ["No action needed"],
    "R-Unsure-001": ["Have an analyst confirm the class", "Label the flow for the next training run"],
    "R-Rate-001": ["Confirm the rate on the switch", "Limit the sender if no transfer was planned"],
}
RULE_IDS = [r[1] for r in RULES]

# Packet-rate threshold of rule 10 and the threshold classifier.
RATE_ALERT_PPS = 100000.0
UNSURE_CONFIDENCE = 0.55

# Named destination ports.
SERVICE_PORTS = {
    20: "FTP-Data", 21: "FTP", 22: "SSH", 23: "Telnet", 25: "SMTP", 53: "DNS", 67: "DHCP", 80: "HTTP",
    110: "POP3", 135: "RPC", 139: "NetBIOS", 143: "IMAP", 161: "SNMP", 389: "LDAP", 443: "HTTPS",
    445: "SMB", 465: "SMTPS", 514: "Syslog", 587: "SMTP-Submission", 636: "LDAPS", 993: "IMAPS",
    995: "POP3S", 1433: "MSSQL", 1521: "Oracle", 3306: "MySQL", 3389: "RDP", 5432: "PostgreSQL",
    5900: "VNC", 6379: "Redis", 8080: "HTTP-Alt", 8443: "HTTPS-Alt", 9200: "Elasticsearch",
    27017: "MongoDB",
}

# Connection-record attack names by family; anything else is Normal.
CONNECTION_FAMILIES = {
    "Normal": ["normal"],
    "DoS": ["back", "land", "neptune", "pod", "smurf", "teardrop", "mailbomb", "apache2", "processtable",
            "udpstorm", "worm"],
    "Probe": ["ipsweep", "nmap", "portsweep", "satan", "mscan", "saint"],
    "R2L": ["ftp_write", "guess_passwd", "imap", "multihop", "phf", "spy", "warezclient", "warezmaster",
            "sendmail", "named", "snmpgetattack", "snmpguess", "xlock", "xsnoop"],
    "U2R": ["buffer_overflow", "loadmodule", "perl", "rootkit", "httptunnel", "ps", "sqlattack", "xterm"],
}
CONNECTION_CLASSES = sorted(CONNECTION_FAMILIES)

# Connection-record layout: the 43 headerless fields in order.
CONNECTION_FIELDS = [
    ("duration", "double"), ("protocol_type", "string"), ("service", "string"), ("flag", "string"),
    ("src_bytes", "double"), ("dst_bytes", "double"), ("land", "double"), ("wrong_fragment", "double"),
    ("urgent", "double"), ("hot", "double"), ("num_failed_logins", "double"), ("logged_in", "double"),
    ("num_compromised", "double"), ("root_shell", "double"), ("su_attempted", "double"),
    ("num_root", "double"), ("num_file_creations", "double"), ("num_shells", "double"),
    ("num_access_files", "double"), ("num_outbound_cmds", "double"), ("is_host_login", "double"),
    ("is_guest_login", "double"), ("count", "double"), ("srv_count", "double"), ("serror_rate", "double"),
    ("srv_serror_rate", "double"), ("rerror_rate", "double"), ("srv_rerror_rate", "double"),
    ("same_srv_rate", "double"), ("diff_srv_rate", "double"), ("srv_diff_host_rate", "double"),
    ("dst_host_count", "double"), ("dst_host_srv_count", "double"), ("dst_host_same_srv_rate", "double"),
    ("dst_host_diff_srv_rate", "double"), ("dst_host_same_src_port_rate", "double"),
    ("dst_host_srv_diff_host_rate", "double"), ("dst_host_serror_rate", "double"),
    ("dst_host_srv_serror_rate", "double"), ("dst_host_rerror_rate", "double"),
    ("dst_host_srv_rerror_rate", "double"), ("attack", "string"), ("level", "int"),
]
CONNECTION_CATEGORICAL = ["protocol_type", "service", "flag"]

# Scenario presets: family weights in listed order. The first preset is the default.
SCENARIO_PRESETS = {
    "Mixed": [("BENIGN", 2), ("DDoS", 2), ("DoS", 2), ("PortScan", 2), ("BruteForce", 2), ("Botnet", 1),
              ("WebAttack", 1), ("Infiltration", 1)],
    "Availability": [("BENIGN", 1), ("DDoS", 5), ("DoS", 3), ("PortScan", 1)],
    "Credentials": [("BENIGN", 2), ("BruteForce", 5), ("Botnet", 2), ("PortScan", 1)],
    "Web": [("BENIGN", 2), ("WebAttack", 5), ("PortScan", 2), ("BruteForce", 1)],
    "Reconnaissance": [("BENIGN", 2), ("PortScan", 4), ("BruteForce", 2), ("Infiltration", 2)],
    "Benign": [("BENIGN", 1)],
}

# Certainty-factor weight of each severity.
SEVERITY_CF = {"Critical": 0.95, "High": 0.80, "Medium": 0.55, "Low": 0.30, "Informational": 0.10}

# DEFCON levels: lower bound of the raw threat score for levels 5, 4, 3, 2, 1.
DEFCON_FLOORS = [(85.0, "DEFCON 1"), (60.0, "DEFCON 2"), (40.0, "DEFCON 3"), (20.0, "DEFCON 4"), (0.0, "DEFCON 5")]
THREAT_WEIGHTS = {"Critical": 1.0, "High": 0.55, "Medium": 0.20, "Low": 0.05}

DEFAULT_RUN = "run-20260309-forest"
