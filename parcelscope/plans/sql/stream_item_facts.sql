-- uses: item_facts
SELECT * FROM item_facts
