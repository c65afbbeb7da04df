-- needs: campaign_contacts
SELECT * FROM campaign_contacts WHERE customer_id IS NOT NULL AND campaign IS NOT NULL AND sent_at IS NOT NULL
