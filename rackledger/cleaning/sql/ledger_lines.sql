-- uses: billing_facts
FROM billing_facts WHERE charge_type <> 'UnusedCommitment'
